-- uses: hourly_profile, best_hours
SELECT
    local_hour::INTEGER AS local_hour, pm25,
    CASE WHEN pm25 > 30 THEN 'poor' WHEN pm25 > 15 THEN 'moderate' WHEN pm25 <= 15 THEN 'good' END
        AS band,
    local_hour IS NOT DISTINCT FROM (SELECT of_week FROM best_hours) AS is_best
FROM range(24) AS slots(local_hour) LEFT JOIN hourly_profile USING (local_hour)
