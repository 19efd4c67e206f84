-- uses: normalize_readings
SELECT run_id, record_pos, value_pos, concat_ws(',',
    if(measurement_id IS NULL, 'measurement_id', NULL),
    if(sensor_id IS NULL, 'sensor_id', NULL),
    if(location_id IS NULL, 'location_id', NULL),
    if(ts_utc IS NULL, 'ts_utc', NULL),
    if(latitude IS NULL, 'latitude', NULL),
    if(longitude IS NULL, 'longitude', NULL),
    if(coalesce(raw_value, '') = '', 'raw_value', NULL)
) AS missing_fields
FROM normalize_readings
WHERE missing_fields <> ''
