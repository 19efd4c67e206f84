-- uses: plausible_silver
WITH marked AS (
    SELECT
        location_id, ts_utc, value,
        ts_utc > lag(ts_utc) OVER (PARTITION BY location_id ORDER BY ts_utc) + INTERVAL 60 MINUTE
            AS after_pause
    FROM plausible_silver
    WHERE pollutant_code = 'P2' AND NOT indoor AND value > 15
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY location_id ORDER BY ts_utc) AS spell
    FROM marked
)
SELECT
    location_id, min(ts_utc) AS started_at, max(ts_utc) AS ended_at,
    max(value) AS peak_value, count(*) AS n_rows
FROM numbered
GROUP BY location_id, spell
HAVING ended_at >= started_at + INTERVAL 30 MINUTE
