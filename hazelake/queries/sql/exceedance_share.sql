-- uses: outdoor
SELECT
    pollutant_code, local_date, count(*) AS n_facts, count(*) FILTER (is_above) AS n_above,
    round(n_above * 1000 / n_facts) / 10 AS pct_above_limit,
    count(DISTINCT sensor_key) AS active_sensors
FROM outdoor
WHERE local_date IS NOT NULL
GROUP BY pollutant_code, local_date
