-- uses: quality_report
SELECT
    run_id, rule, n_total AS n_checked, failed AS n_rejected,
    if(n_total = 0, 0, printf('%.2f', 100.0::DOUBLE * (n_total - failed) / n_total)::DOUBLE)
        AS pass_rate
FROM quality_report q, rules r, (
    SELECT count(*) AS failed FROM failures f WHERE f.run_id = q.run_id AND f.rule = r.rule
)
