-- uses: outdoor_pm25
WITH RECURSIVE polluted AS (
    SELECT block_lat AS cell_lat, block_lon AS cell_lon, avg(value_ug_m3) AS pm25
    FROM outdoor_pm25
    WHERE in_last_week AND block_lat IS NOT NULL AND block_lon IS NOT NULL
    GROUP BY ALL
    HAVING sum(value_ug_m3) > 15 * count(*)
), reached AS (
    SELECT *, cell_lat AS to_lat, cell_lon AS to_lon FROM polluted
    UNION
    SELECT r.cell_lat, r.cell_lon, r.pm25, p.cell_lat, p.cell_lon
    FROM reached r JOIN polluted p ON abs(p.cell_lat - to_lat) <= 1 AND abs(p.cell_lon - to_lon) <= 1
)
SELECT
    cell_lat, cell_lon, pm25, min(to_lat) AS hotspot_lat,
    first(to_lon ORDER BY to_lat, to_lon) AS hotspot_lon, count(*) AS hotspot_cells
FROM reached
GROUP BY ALL
