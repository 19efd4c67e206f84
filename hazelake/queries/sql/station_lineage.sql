WITH RECURSIVE links AS (
    SELECT DISTINCT sensor_id, location_id
    FROM fact_measurement JOIN dim_sensor USING (sensor_key) JOIN dim_location USING (location_key)
), kin AS (
    SELECT sensor_id, sensor_id AS relative_id FROM links
    UNION
    SELECT kin.sensor_id, other.sensor_id
    FROM kin
    JOIN links own ON own.sensor_id = relative_id
    JOIN links other ON other.location_id = own.location_id
)
SELECT
    kin.sensor_id, min(relative_id) AS family_id,
    count(DISTINCT relative_id) AS n_sensors, count(DISTINCT location_id) AS n_locations
FROM kin JOIN links ON links.sensor_id = relative_id
GROUP BY kin.sensor_id
