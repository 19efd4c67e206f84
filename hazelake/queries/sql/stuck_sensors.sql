WITH series AS (
    SELECT sensor_id, ts_utc, min(value_ug_m3) AS stuck_value
    FROM fact_measurement JOIN dim_sensor USING (sensor_key) JOIN dim_pollutant USING (pollutant_key)
    WHERE pollutant_code = 'P2'
    GROUP BY ALL
), numbered AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY sensor_id ORDER BY ts_utc)
            - row_number() OVER (PARTITION BY sensor_id, stuck_value ORDER BY ts_utc) AS stretch
    FROM series
)
SELECT sensor_id, min(ts_utc) AS started_at, max(ts_utc) AS ended_at, stuck_value, count(*) AS n_instants
FROM numbered
GROUP BY sensor_id, stuck_value, stretch
HAVING n_instants >= 5 AND ended_at >= started_at + INTERVAL 6 HOUR
