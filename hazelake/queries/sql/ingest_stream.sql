-- uses: readable_runs as runs, decoded_readings as readings, inserted
SELECT
    measurement_id, run_id, sensor_id, location_id, pollutant_code, value_ug_m3,
    ts_utc, local_date, local_hour
FROM inserted
