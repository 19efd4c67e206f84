-- uses: readable_runs as runs, decoded_readings as readings, outcomes
SELECT
    run_id, status, n_total, n_valid, n_rejected,
    0::BIGINT AS n_inserted,
    if(status = 'loaded', n_valid, 0) AS n_ignored,
    n_valid AS n_silver_rows,
    n_rejected AS n_quarantine_rows,
    o.n_inserted + (SELECT count(*) FROM fact_measurement f WHERE f.run_id = o.run_id) AS n_facts
FROM outcomes o
