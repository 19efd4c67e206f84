SELECT location_id, pollutant_code, list(value_ug_m3 ORDER BY value_ug_m3) AS sorted_values
FROM fact_measurement
JOIN dim_location USING (location_key)
JOIN dim_pollutant USING (pollutant_key)
WHERE NOT indoor
GROUP BY ALL
