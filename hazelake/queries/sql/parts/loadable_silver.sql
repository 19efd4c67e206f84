SELECT * FROM silver_measurements
WHERE run_id NOT IN (
    SELECT run_id FROM silver_measurements
    WHERE pollutant_code NOT IN (SELECT pollutant_code FROM dim_pollutant)
        OR TRY_CAST(value::VARCHAR AS DECIMAL(18, 6)) IS NULL
)
