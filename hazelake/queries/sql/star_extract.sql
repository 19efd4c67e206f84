SELECT
    measurement_id, date AS local_date, local_hour, is_weekend, ts_utc, sensor_id, sensor_model,
    location_id, latitude, longitude, indoor, label AS pollutant, value_ug_m3
FROM fact_measurement
JOIN dim_date USING (date_key)
JOIN dim_sensor USING (sensor_key)
JOIN dim_location USING (location_key)
JOIN dim_pollutant USING (pollutant_key)
WHERE date >= '2026-10-19'
