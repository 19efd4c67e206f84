-- The keys of new sensors are free, and left out.
SELECT sensor_id, sensor_key, sensor_model, manufacturer, false AS is_new FROM dim_sensor
UNION ALL
SELECT sensor_id, NULL, sensor_model, manufacturer, true
FROM silver_measurements ANTI JOIN dim_sensor USING (sensor_id)
QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY as_of, run_id, record_pos, value_pos) = 1
