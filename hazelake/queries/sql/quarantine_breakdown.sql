WITH split AS (
    SELECT
        run_date, run_id, sensor_id,
        coalesce(nullif(translate(
            trim(sensor_model, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'
        ), ''), 'UNKNOWN') AS model,
        [piece FOR piece IN list_distinct(string_split(reject_reasons, ',')) IF piece <> ''] AS failed
    FROM quarantined_measurements
)
SELECT
    run_date, model, rule, count(*) AS n_rows, count(*) FILTER (len(failed) = 1) AS n_only_reason,
    count(DISTINCT sensor_id) AS n_sensors, count(DISTINCT run_id) AS n_runs
FROM (SELECT *, unnest(failed) AS rule FROM split)
GROUP BY ALL
