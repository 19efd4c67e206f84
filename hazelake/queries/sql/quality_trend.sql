WITH daily AS (
    SELECT
        rule, created_at::DATE AS log_date, count(*) AS n_runs,
        sum(q.n_checked)::BIGINT AS n_checked, sum(q.n_rejected)::BIGINT AS n_rejected,
        coalesce(100 * sum(q.n_checked - q.n_rejected) / nullif(sum(q.n_checked), 0), 0) AS pass_rate,
        first(run_id ORDER BY q.pass_rate, run_id) FILTER (q.n_checked > 0) AS worst_run_id
    FROM quality_log q
    GROUP BY rule, log_date
)
SELECT today.* EXCLUDE (worst_run_id), yesterday.pass_rate AS previous_pass_rate, today.worst_run_id
FROM daily today
LEFT JOIN daily yesterday ON yesterday.rule = today.rule AND yesterday.log_date = today.log_date - 1
