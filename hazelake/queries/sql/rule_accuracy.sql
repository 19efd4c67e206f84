-- uses: normalize_readings
SELECT
    run_id, record_pos, value_pos, raw_value,
    CASE
        WHEN raw_value <> '' AND (value IS NULL OR isnan(value)) THEN 'not_numeric'
        WHEN value < 0 THEN 'negative'
        WHEN value > 999 THEN 'too_high'
    END AS value_problem,
    CASE
        WHEN abs(latitude) > 90 AND NOT isnan(latitude) THEN 'impossible'
        WHEN abs(longitude) > 180 AND NOT isnan(longitude) THEN 'impossible'
        WHEN latitude = 0 AND longitude = 0 THEN 'origin'
    END AS position_problem
FROM normalize_readings
WHERE value_problem IS NOT NULL OR position_problem IS NOT NULL
