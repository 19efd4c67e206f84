-- The deliveries arrive in the order of their clocks, so the first to arrive is the earliest.
SELECT measurement_id, run_id, sensor_id, pollutant_code, value, ts_utc
FROM silver_measurements ANTI JOIN fact_measurement USING (measurement_id)
QUALIFY row_number() OVER (
    PARTITION BY measurement_id ORDER BY as_of, run_id, record_pos, value_pos
) = 1
