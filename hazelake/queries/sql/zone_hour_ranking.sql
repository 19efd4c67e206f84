-- uses: paris
SELECT
    zone_lat AS cell_lat, zone_lon AS cell_lon, local_hour, count(*) AS n_facts,
    round(sum(value_ug_m3) * 10 / count(*)) / 10 AS pm25,
    (row_number() OVER (PARTITION BY zone_lat, zone_lon ORDER BY avg(value_ug_m3), local_hour))::INTEGER
        AS hour_rank,
    pm25 > 15 AS avoid
FROM paris
WHERE in_last_week
GROUP BY zone_lat, zone_lon, local_hour
