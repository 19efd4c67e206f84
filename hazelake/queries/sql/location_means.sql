-- uses: paris
SELECT latitude, longitude, round(sum(value_ug_m3) * 10 / count(*)) / 10 AS pm25
FROM paris
WHERE in_last_day
GROUP BY ALL
