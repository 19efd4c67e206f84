-- Outdoor facts with their pollutant and location, and their date and sensor where known.
SELECT
    *,
    date AS local_date,
    date_trunc('hour', ts_utc) AS hour_start,
    floor(latitude * 10)::INTEGER AS zone_lat, floor(longitude * 10)::INTEGER AS zone_lon,
    floor(latitude * 100)::INTEGER AS block_lat, floor(longitude * 100)::INTEGER AS block_lon,
    coalesce(value_ug_m3 > who_24h_limit, false) AS is_above
FROM fact_measurement
JOIN dim_pollutant USING (pollutant_key)
JOIN dim_location USING (location_key)
LEFT JOIN dim_date USING (date_key)
LEFT JOIN dim_sensor USING (sensor_key)
WHERE NOT indoor
