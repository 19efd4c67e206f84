-- uses: paris
SELECT local_hour, round(sum(value_ug_m3) * 10 / count(*)) / 10 AS pm25
FROM paris
WHERE in_last_week
GROUP BY ALL
