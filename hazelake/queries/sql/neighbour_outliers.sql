-- uses: sensor_zone_days
SELECT
    sensor_id, local_date, cell_lat, cell_lon, sensor_mean,
    median(sensor_mean) OVER zone_day AS zone_median,
    count(*) OVER zone_day AS n_sensors,
    CASE WHEN sensor_mean > 2 * zone_median THEN 'high' WHEN 2 * sensor_mean < zone_median THEN 'low' END
        AS direction
FROM sensor_zone_days
WINDOW zone_day AS (PARTITION BY local_date, cell_lat, cell_lon)
QUALIFY n_sensors >= 3 AND direction IS NOT NULL
