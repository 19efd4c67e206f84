-- uses: outdoor_pm25
SELECT
    sensor_id, local_date, zone_lat AS cell_lat, zone_lon AS cell_lon,
    avg(value_ug_m3) AS sensor_mean,
    avg(CASE WHEN value_ug_m3 >= 0 THEN ln(1 + value_ug_m3) END) AS observed
FROM outdoor_pm25
WHERE sensor_id IS NOT NULL AND local_date IS NOT NULL AND zone_lat IS NOT NULL AND zone_lon IS NOT NULL
GROUP BY ALL
