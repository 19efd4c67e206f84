-- uses: outdoor
SELECT
    pollutant_code, is_weekend, local_hour, count(*) AS n_facts,
    avg(value_ug_m3) AS mean_value, median(value_ug_m3::DOUBLE) AS median_value
FROM outdoor
WHERE local_date IS NOT NULL
GROUP BY ALL
