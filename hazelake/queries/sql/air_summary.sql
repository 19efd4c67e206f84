-- uses: best_hours
SELECT
    round(sum(value_ug_m3) * 10 / count(*)) / 10 AS pm25,
    round(sum(is_above::INTEGER) * 1000 / count(*)) / 10 AS pct_above_limit,
    count(DISTINCT sensor_key) AS active_sensors,
    max(ts_utc) AS latest_ts,
    (SELECT of_week FROM best_hours) AS best_hour,
    15 AS who_limit
FROM paris
WHERE in_last_day
