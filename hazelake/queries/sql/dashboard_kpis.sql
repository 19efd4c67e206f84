-- uses: air_summary
SELECT pct_above_limit, (SELECT of_day FROM best_hours) AS best_hour, active_sensors FROM air_summary
