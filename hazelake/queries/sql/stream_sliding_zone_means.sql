-- uses: paris
SELECT
    zone_lat AS cell_lat, zone_lon AS cell_lon, window_start,
    count(*) AS n_facts, count(*) FILTER (value_ug_m3 > 15) AS n_above, avg(value_ug_m3) AS pm25
FROM (SELECT *, hour_start - to_hours(unnest(range(24))) AS window_start FROM paris)
GROUP BY ALL
