-- uses: paris
SELECT
    first(local_hour ORDER BY day_mean, local_hour) FILTER (day_mean IS NOT NULL) AS of_day,
    first(local_hour ORDER BY week_mean, local_hour) AS of_week
FROM (
    SELECT local_hour, avg(value_ug_m3) FILTER (in_last_day) AS day_mean, avg(value_ug_m3) AS week_mean
    FROM paris
    WHERE in_last_week
    GROUP BY local_hour
)
