SELECT measurement_id, count(*) AS occurrences, count(DISTINCT value_ug_m3) AS n_values
FROM fact_measurement
GROUP BY ALL
HAVING occurrences > 1
