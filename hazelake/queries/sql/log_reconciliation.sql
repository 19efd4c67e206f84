WITH stored AS (
    SELECT run_id, count(*) AS facts FROM fact_measurement GROUP BY run_id
), held AS (
    SELECT run_id, count(*) AS rejects FROM quarantined_measurements GROUP BY run_id
)
SELECT
    run_id, n_inserted AS logged_inserted, coalesce(facts, 0) AS n_facts,
    n_rejected AS logged_rejected, coalesce(rejects, 0) AS n_quarantined,
    CASE
        WHEN job_id IS NULL THEN 'unlogged'
        WHEN n_inserted + n_rejected IS NULL THEN 'incomplete'
        WHEN n_rejected <> n_quarantined THEN 'mismatch'
        WHEN n_inserted = n_facts THEN 'ok'
        WHEN n_inserted = 0 THEN 'replayed'
        ELSE 'mismatch'
    END AS verdict
FROM ingestion_log FULL JOIN stored USING (run_id) FULL JOIN held USING (run_id)
WHERE run_id IS NOT NULL
