-- uses: outcomes, run_folders
SELECT
    run_id,
    coalesce(stored.job_id, runs.job_id) AS job_id,
    TIMESTAMP '2026-10-28' AS executed_at,
    'bronze/responses/' || by_date AS bronze_path,
    if(n_valid > 0, 'silver/measurements/' || by_day, NULL) AS silver_path,
    n_total, n_valid, n_rejected, n_inserted, n_ignored, status, '' AS message
FROM outcomes
JOIN runs USING (run_id)
JOIN run_folders USING (run_id)
LEFT JOIN (SELECT run_id, job_id FROM ingestion_log) stored USING (run_id)
UNION ALL
SELECT * FROM ingestion_log ANTI JOIN runs USING (run_id)
