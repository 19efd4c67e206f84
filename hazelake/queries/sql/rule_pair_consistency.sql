-- uses: normalize_readings
WITH last_values AS (
    SELECT * FROM normalize_readings
    WHERE value IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY run_id, sensor_id, ts_utc, pollutant_code
        ORDER BY record_pos DESC, value_pos DESC
    ) = 1
)
SELECT
    p1.run_id, p1.sensor_id, p1.ts_utc,
    p1.record_pos AS p1_record_pos, p1.value_pos AS p1_value_pos, p1.value AS p1_value,
    p2.record_pos AS p2_record_pos, p2.value_pos AS p2_value_pos, p2.value AS p2_value
FROM last_values p1
JOIN last_values p2
    ON p1.run_id = p2.run_id
    AND p1.sensor_id IS NOT DISTINCT FROM p2.sensor_id
    AND p1.ts_utc IS NOT DISTINCT FROM p2.ts_utc
WHERE p1.pollutant_code = 'P1' AND p2.pollutant_code = 'P2'
    AND p2.value > p1.value AND NOT isnan(p2.value)
