-- uses: outdoor
SELECT
    location_id, pollutant_code, local_date, count(*) AS n_facts,
    count(DISTINCT local_hour)::INTEGER AS n_hours,
    avg(value_ug_m3) AS mean_value, max(value_ug_m3) AS max_value,
    coalesce(sum(value_ug_m3) > sum(who_24h_limit), false) AS above_limit
FROM outdoor
WHERE local_date IS NOT NULL
GROUP BY ALL
