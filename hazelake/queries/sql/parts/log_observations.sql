SELECT
    sensor_id,
    concat_ws(' ', date, floor(latitude * 10), floor(longitude * 10)) AS zone_day,
    avg(ln(1 + value_ug_m3)) AS observed
FROM fact_measurement
JOIN dim_location USING (location_key)
JOIN dim_sensor USING (sensor_key)
JOIN dim_pollutant USING (pollutant_key)
JOIN dim_date USING (date_key)
WHERE pollutant_code = 'P2' AND NOT indoor AND value_ug_m3 >= 0
    AND latitude IS NOT NULL AND longitude IS NOT NULL
GROUP BY ALL
