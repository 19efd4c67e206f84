-- uses: plausible_silver as admitted, inserted
WITH everything AS (
    SELECT location_id, pollutant_code, date AS local_date, value_ug_m3, false AS is_new
    FROM fact_measurement
    JOIN dim_location USING (location_key)
    JOIN dim_pollutant USING (pollutant_key)
    JOIN dim_date USING (date_key)
    UNION ALL
    SELECT location_id, pollutant_code, local_date, value_ug_m3, true FROM inserted
)
SELECT
    location_id, pollutant_code, local_date, count(*) AS n_facts,
    sum(value_ug_m3)::DECIMAL(28, 6) AS value_sum,
    min(value_ug_m3) AS value_min, max(value_ug_m3) AS value_max,
    CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated' ELSE 'kept' END
        AS change
FROM everything
GROUP BY ALL
