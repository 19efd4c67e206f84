SELECT
    floor(latitude)::INTEGER AS region_lat, floor(longitude)::INTEGER AS region_lon,
    date AS local_date, list(sensor_key) AS sensor_of_each_fact
FROM fact_measurement
JOIN dim_location USING (location_key)
JOIN dim_date USING (date_key)
WHERE latitude IS NOT NULL AND longitude IS NOT NULL
GROUP BY ALL
