WITH counts AS (
    SELECT 'fact_measurement' AS table_name, 'not_null' AS kind,
        count(*) - count(COLUMNS(* EXCLUDE run_id))
    FROM fact_measurement
    UNION ALL BY NAME
    SELECT 'fact_measurement' AS table_name, 'unique' AS kind,
        count(measurement_id) - count(DISTINCT measurement_id) AS measurement_id
    FROM fact_measurement
    UNION ALL BY NAME
    SELECT 'fact_measurement' AS table_name, 'foreign_key' AS kind,
        count(*) FILTER (date_key NOT IN (SELECT date_key FROM dim_date)) AS date_key,
        count(*) FILTER (sensor_key NOT IN (SELECT sensor_key FROM dim_sensor)) AS sensor_key,
        count(*) FILTER (location_key NOT IN (SELECT location_key FROM dim_location))
            AS location_key,
        count(*) FILTER (pollutant_key NOT IN (SELECT pollutant_key FROM dim_pollutant))
            AS pollutant_key
    FROM fact_measurement
    UNION ALL BY NAME
    SELECT 'dim_date' AS table_name, 'not_null' AS kind, count(*) - count(COLUMNS(*))
    FROM dim_date
    UNION ALL BY NAME
    SELECT 'dim_date' AS table_name, 'unique' AS kind,
        count(date_key) - count(DISTINCT date_key) AS date_key
    FROM dim_date
    UNION ALL BY NAME
    SELECT 'dim_sensor' AS table_name, 'not_null' AS kind, count(*) - count(COLUMNS('_key|_id'))
    FROM dim_sensor
    UNION ALL BY NAME
    SELECT 'dim_sensor' AS table_name, 'unique' AS kind,
        count(COLUMNS('_key|_id')) - count(DISTINCT COLUMNS('_key|_id'))
    FROM dim_sensor
    UNION ALL BY NAME
    SELECT 'dim_location' AS table_name, 'not_null' AS kind, count(*) - count(COLUMNS('_key|_id'))
    FROM dim_location
    UNION ALL BY NAME
    SELECT 'dim_location' AS table_name, 'unique' AS kind,
        count(COLUMNS('_key|_id')) - count(DISTINCT COLUMNS('_key|_id'))
    FROM dim_location
    UNION ALL BY NAME
    SELECT 'dim_pollutant' AS table_name, 'not_null' AS kind,
        count(*) - count(COLUMNS(* EXCLUDE who_24h_limit))
    FROM dim_pollutant
    UNION ALL BY NAME
    SELECT 'dim_pollutant' AS table_name, 'unique' AS kind,
        count(COLUMNS('_key|_code')) - count(DISTINCT COLUMNS('_key|_code'))
    FROM dim_pollutant
    UNION ALL BY NAME
    SELECT 'ingestion_log' AS table_name, 'not_null' AS kind,
        count(*) - count(COLUMNS(['run_id', 'job_id', 'executed_at', 'status']))
    FROM ingestion_log
    UNION ALL BY NAME
    SELECT 'ingestion_log' AS table_name, 'unique' AS kind,
        count(run_id) - count(DISTINCT run_id) AS run_id
    FROM ingestion_log
    UNION ALL BY NAME
    SELECT 'quality_log' AS table_name, 'not_null' AS kind,
        count(*) - count(COLUMNS(* EXCLUDE details))
    FROM quality_log
    UNION ALL BY NAME
    SELECT 'quality_log' AS table_name, 'unique' AS kind,
        count(*) - count(DISTINCT (run_id, rule)) AS "run_id,rule"
    FROM quality_log
    WHERE run_id IS NOT NULL AND rule IS NOT NULL
)
UNPIVOT counts ON COLUMNS(* EXCLUDE (table_name, kind)) INTO NAME column_name VALUE n_violations
