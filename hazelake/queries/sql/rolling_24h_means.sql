-- uses: location_hours
SELECT
    location_id, hour_start, hour_mean,
    (sum(n) OVER last_day)::BIGINT AS n_facts_24h,
    sum(total) OVER last_day / sum(n) OVER last_day AS mean_24h
FROM location_hours
WINDOW last_day AS (PARTITION BY location_id ORDER BY hour_start RANGE INTERVAL 23 HOUR PRECEDING)
