-- uses: location_hours
WITH bad_hours AS (
    SELECT
        *,
        hour_start - to_hours(row_number() OVER (PARTITION BY location_id ORDER BY hour_start))
            AS episode
    FROM location_hours
    WHERE total > 15 * n
)
SELECT
    location_id, min(hour_start) AS started_at, max(hour_start) + INTERVAL 1 HOUR AS ended_at,
    count(*)::INTEGER AS n_hours, max(hour_mean) AS peak_hour_mean, sum(total) / sum(n) AS mean_value
FROM bad_hours
GROUP BY location_id, episode
HAVING n_hours >= 3
