SELECT
    run_id, record_pos, value_pos, measurement_id, date_key, sensor_key, location_key, pollutant_key,
    list_count([date_key, sensor_key, location_key, pollutant_key]) = 4 AS keys_found,
    measurement_id IN (SELECT measurement_id FROM fact_measurement) AS already_loaded
FROM silver_measurements
LEFT JOIN dim_date ON date = local_date
LEFT JOIN dim_sensor USING (sensor_id)
LEFT JOIN dim_location USING (location_id)
LEFT JOIN dim_pollutant USING (pollutant_code)
