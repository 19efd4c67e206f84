-- uses: outdoor
SELECT
    *,
    ts_utc >= '2026-10-24 23:30:00' AS in_last_day,
    ts_utc >= '2026-10-18 23:30:00' AS in_last_week
FROM outdoor
WHERE pollutant_code = 'P2'
