-- uses: quality_rule_report
SELECT
    run_id, rule,
    coalesce(stored.job_id, runs.job_id) AS job_id,
    latest.n_checked, latest.n_rejected, latest.pass_rate,
    json_object('overall_pass_rate', overall.pass_rate)::VARCHAR AS details,
    coalesce(created_at, TIMESTAMP '2026-10-28') AS created_at
FROM quality_rule_report latest
JOIN quality_report overall USING (run_id)
JOIN runs USING (run_id)
LEFT JOIN quality_log stored USING (run_id, rule)
UNION ALL
SELECT * FROM quality_log ANTI JOIN quality_rule_report USING (run_id, rule)
