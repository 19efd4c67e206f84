-- uses: outdoor_pm25
SELECT location_id, hour_start, count(*) AS n, sum(value_ug_m3) AS total, avg(value_ug_m3) AS hour_mean
FROM outdoor_pm25
GROUP BY ALL
