SELECT run_id, rule, n_checked, n_rejected, pass_rate, created_at
FROM quality_log
QUALIFY run_id = first(run_id) OVER (ORDER BY created_at DESC, run_id DESC)
