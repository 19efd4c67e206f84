WITH judged AS (
    SELECT
        *,
        date_key NOT IN (SELECT date_key FROM dim_date)
            OR sensor_key NOT IN (SELECT sensor_key FROM dim_sensor)
            OR location_key NOT IN (SELECT location_key FROM dim_location)
            OR pollutant_key NOT IN (SELECT pollutant_key FROM dim_pollutant) AS is_orphan
    FROM fact_measurement
    LEFT JOIN (SELECT run_id, min(created_at) AS logged_at FROM quality_log GROUP BY run_id) USING (run_id)
)
SELECT
    measurement_id, sensor_key, location_key, pollutant_key, value_ug_m3, ts_utc, run_id,
    if(is_orphan, 'orphan', 'duplicate') AS reason
FROM judged
QUALIFY is_orphan OR 1 < row_number() OVER (
    PARTITION BY measurement_id, is_orphan
    ORDER BY
        logged_at, date_key, local_hour, sensor_key, location_key, pollutant_key, value_ug_m3, ts_utc,
        run_id
)
