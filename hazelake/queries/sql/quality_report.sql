-- uses: checked
WITH counts AS (
    SELECT run_id, count(is_valid) AS n_total, count(*) FILTER (is_valid) AS n_valid
    FROM runs LEFT JOIN checked USING (run_id)
    GROUP BY run_id
)
SELECT
    run_id, n_total, n_valid, n_total - n_valid AS n_rejected,
    if(n_total = 0, 0, printf('%.2f', 100.0::DOUBLE * n_valid / n_total)::DOUBLE) AS pass_rate,
    pass_rate >= 50 AS passed
FROM counts
