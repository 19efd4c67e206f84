-- uses: paris
WITH weeks AS (
    SELECT
        zone_lat AS cell_lat, zone_lon AS cell_lon, in_last_week,
        round(sum(value_ug_m3) * 10 / count(*)) / 10 AS pm25,
        count(DISTINCT sensor_key) AS active_sensors
    FROM paris
    WHERE ts_utc >= '2026-10-11 23:30:00'
    GROUP BY ALL
)
SELECT
    cell_lat, cell_lon, recent.pm25, recent.active_sensors,
    (rank() OVER (ORDER BY recent.pm25))::INTEGER AS zone_rank, earlier.pm25 AS previous_pm25
FROM (FROM weeks WHERE in_last_week) recent
LEFT JOIN (FROM weeks WHERE NOT in_last_week) earlier USING (cell_lat, cell_lon)
