-- uses: plausible_silver
SELECT
    location_id, pollutant_code, date_trunc('hour', ts_utc) AS hour_start,
    count(*) AS n_measurements, avg(value) AS mean_value, max(value) AS max_value
FROM (SELECT DISTINCT measurement_id, location_id, pollutant_code, ts_utc, value FROM plausible_silver)
GROUP BY ALL
