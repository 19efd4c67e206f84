-- uses: inserted
SELECT
    run_id, if(passed, 'loaded', 'quality_alert') AS status, n_total, n_valid, n_rejected, pass_rate,
    coalesce(n_new, 0) AS n_inserted,
    if(passed, n_valid, 0) - n_inserted AS n_ignored
FROM quality_report
LEFT JOIN (SELECT run_id, count(*) AS n_new FROM inserted GROUP BY run_id) USING (run_id)
