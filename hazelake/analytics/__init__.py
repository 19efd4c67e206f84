"""Read-only analytical queries on air quality, sensors and data lake health."""
