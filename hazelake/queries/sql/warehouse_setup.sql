SELECT 'dim_pollutant' AS table_name, 3::BIGINT AS n_rows_fresh, 3::BIGINT AS n_rows_final
UNION ALL SELECT 'dim_date', 0, count(*) FROM dim_date
UNION ALL SELECT 'dim_sensor', 0, count(*) FROM dim_sensor
UNION ALL SELECT 'dim_location', 0, count(*) FROM dim_location
UNION ALL SELECT 'fact_measurement', 0, count(*) FROM fact_measurement
UNION ALL SELECT 'ingestion_log', 0, count(*) FROM ingestion_log
UNION ALL SELECT 'quality_log', 0, count(*) FROM quality_log
