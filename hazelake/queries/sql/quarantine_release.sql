SELECT
    measurement_id, run_id, record_pos, value_pos, sensor_id, location_id, pollutant_code, value, ts_utc
FROM quarantined_measurements ANTI JOIN fact_measurement USING (measurement_id)
WHERE reject_reasons = 'accuracy' AND measurement_id IS NOT NULL AND value BETWEEN 0 AND 999
    AND (isnan(latitude) OR abs(latitude) <= 90) IS NOT FALSE
    AND (isnan(longitude) OR abs(longitude) <= 180) IS NOT FALSE
    AND (latitude = 0 AND longitude = 0) IS NOT TRUE
QUALIFY row_number() OVER (
    PARTITION BY measurement_id ORDER BY as_of, run_id, record_pos, value_pos
) = 1
