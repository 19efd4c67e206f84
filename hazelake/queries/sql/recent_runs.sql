SELECT run_id, status, n_total, n_valid, n_rejected, n_inserted, n_ignored, executed_at
FROM ingestion_log
ORDER BY executed_at DESC, run_id DESC
LIMIT 10
