-- uses: loadable_silver as admitted, inserted
WITH stored AS (
    SELECT measurement_id, 'key ' || sensor_key AS sensor, ts_utc, pollutant_key, value_ug_m3
    FROM fact_measurement
), loaded AS (
    FROM stored
    UNION ALL
    SELECT
        measurement_id, coalesce('key ' || sensor_key, 'id ' || sensor_id),
        ts_utc, pollutant_key, value_ug_m3
    FROM inserted JOIN dim_pollutant USING (pollutant_code) LEFT JOIN dim_sensor USING (sensor_id)
), staged AS (
    SELECT 'before' AS stage, * FROM stored
    UNION ALL SELECT 'loaded', * FROM loaded
    UNION ALL SELECT 'replayed', * FROM loaded
), numbered AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY stage, measurement_id) AS id_copy,
        row_number() OVER (PARTITION BY stage, sensor, ts_utc, pollutant_key) AS grain_copy
    FROM staged
)
SELECT
    stage, count(measurement_id) AS n_facts,
    count(*) FILTER (id_copy = 2) AS n_duplicate_ids,
    count(*) FILTER (grain_copy = 2) AS n_duplicate_grains,
    coalesce(sum(value_ug_m3), 0)::DECIMAL(28, 6) AS value_sum
FROM (VALUES ('before'), ('loaded'), ('replayed')) stages(stage) LEFT JOIN numbered USING (stage)
GROUP BY stage
