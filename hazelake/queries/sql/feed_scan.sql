-- uses: decoded_readings
SELECT
    run_id, record_pos, id AS reading_id, timestamp AS raw_timestamp,
    sensor.id AS sensor_id, sensor.sensor_type.name AS sensor_model, sensor.sensor_type.manufacturer,
    location.id AS location_id, location.latitude, location.longitude, location.indoor,
    location.country, coalesce(len(sensordatavalues), 0)::INTEGER AS n_entries
FROM decoded_readings
