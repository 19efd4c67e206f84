"""Models trained on the star schema using Spark ML or joins and aggregations."""
