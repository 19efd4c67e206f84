-- uses: readings, entries
WITH climate AS (
    SELECT location_id, ts_utc AS humidity_ts, max(value) AS humidity
    FROM entries
    WHERE pollutant_code = 'humidity' AND value BETWEEN 0 AND 100
    GROUP BY ALL
)
SELECT run_id, record_pos, value_pos, e.location_id, ts_utc, value, humidity_ts, humidity
FROM entries e
LEFT JOIN climate c
    ON c.location_id = e.location_id AND abs(epoch(humidity_ts) - epoch(ts_utc)) <= 300
WHERE pollutant_code = 'P2' AND value BETWEEN 0 AND 999
    AND e.location_id IS NOT NULL AND ts_utc IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY run_id, record_pos, value_pos
    ORDER BY abs(epoch(humidity_ts) - epoch(ts_utc)), humidity_ts
) = 1
