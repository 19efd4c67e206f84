SELECT
    measurement_id,
    count(DISTINCT run_id) AS n_runs,
    first(run_id ORDER BY as_of, run_id, record_pos, value_pos) AS first_run_id,
    first(value ORDER BY as_of, run_id, record_pos, value_pos) AS first_value,
    last(run_id ORDER BY as_of, run_id, record_pos, value_pos) AS last_run_id,
    last(value ORDER BY as_of, run_id, record_pos, value_pos) AS last_value,
    count(DISTINCT value) > 1 AS revised
FROM silver_measurements
GROUP BY measurement_id
HAVING n_runs > 1
