SELECT
    sensor_id, ts_utc AS last_seen,
    lead(ts_utc) OVER (PARTITION BY sensor_id ORDER BY ts_utc) AS resumed_at,
    date_sub('second', last_seen, coalesce(resumed_at, '2026-10-25 23:30:00')) AS silent_seconds
FROM (SELECT DISTINCT sensor_id, ts_utc FROM fact_measurement JOIN dim_sensor USING (sensor_key))
QUALIFY coalesce(resumed_at, '2026-10-25 23:30:00') > last_seen + INTERVAL 12 HOUR
