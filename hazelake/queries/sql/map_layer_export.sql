-- uses: location_means
SELECT
    *,
    CASE WHEN pm25 > 30 THEN 'poor' WHEN pm25 > 15 THEN 'moderate' ELSE 'good' END AS band,
    band = 'good' AS within_limit,
    least(pm25 / 40, 1) AS heat
FROM location_means
