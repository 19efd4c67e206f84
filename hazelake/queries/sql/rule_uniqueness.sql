-- uses: normalize_readings
SELECT
    run_id, record_pos, value_pos, measurement_id,
    CASE WHEN measurement_id IS NOT NULL AND row_number() OVER same_id > 1
        THEN first(record_pos) OVER same_id END AS id_first_record_pos,
    CASE WHEN sensor_id IS NOT NULL AND ts_utc IS NOT NULL AND row_number() OVER same_grain > 1
        THEN first(record_pos) OVER same_grain END AS grain_first_record_pos
FROM normalize_readings
WINDOW
    same_id AS (PARTITION BY run_id, measurement_id ORDER BY record_pos, value_pos),
    same_grain AS (
        PARTITION BY run_id, sensor_id, ts_utc, pollutant_code ORDER BY record_pos, value_pos
    )
QUALIFY coalesce(id_first_record_pos, grain_first_record_pos) IS NOT NULL
