-- uses: normalize_readings, runs
SELECT
    run_id, record_pos, value_pos, sensor_id, ts_utc,
    date_sub('second', ts_utc, as_of) AS age_seconds,
    CASE
        WHEN ts_utc < as_of - INTERVAL 60 MINUTE THEN 'stale'
        WHEN ts_utc > as_of + INTERVAL 5 MINUTE THEN 'future'
    END AS problem
FROM normalize_readings JOIN runs USING (run_id)
WHERE problem IS NOT NULL
