SELECT
    sensor_key, ts_utc, pollutant_key, count(*) AS occurrences, count(DISTINCT measurement_id) AS n_ids
FROM fact_measurement
GROUP BY ALL
HAVING occurrences > 1
