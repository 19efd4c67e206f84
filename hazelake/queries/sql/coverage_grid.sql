-- uses: paris
WITH blocks AS (
    SELECT range::INTEGER AS cell_lat, unnest(range(190, 291))::INTEGER AS cell_lon
    FROM range(4850, 4911)
)
SELECT
    cell_lat, cell_lon,
    count(DISTINCT sensor_key) FILTER (in_last_day) AS active_sensors,
    max(ts_utc) AS last_seen,
    CASE WHEN last_seen IS NULL THEN 'no_data' WHEN active_sensors = 0 THEN 'silent' ELSE 'active' END
        AS coverage
FROM blocks LEFT JOIN paris ON block_lat = cell_lat AND block_lon = cell_lon
GROUP BY cell_lat, cell_lon
