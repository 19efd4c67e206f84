-- uses: checked
SELECT
    run_id, record_pos, value_pos,
    year(run_date)::INTEGER AS year, month(run_date)::INTEGER AS month, day(run_date)::INTEGER AS day,
    measurement_id, sensor_id, pollutant_code, raw_value, ts_utc, reject_reasons
FROM checked
WHERE NOT is_valid
