-- uses: outcomes
WITH entries AS (
    SELECT
        run_id, status, n_total, n_valid, n_rejected,
        if(as_of < '2026-10-26', 0, o.n_inserted) AS n_inserted,
        o.n_ignored + if(as_of < '2026-10-26', o.n_inserted, 0) AS n_ignored
    FROM outcomes o JOIN runs USING (run_id)
    UNION ALL
    SELECT run_id, status, n_total, n_valid, n_rejected, n_inserted, n_ignored
    FROM ingestion_log ANTI JOIN runs USING (run_id)
), facts AS (
    SELECT run_id FROM fact_measurement UNION ALL SELECT run_id FROM inserted
)
SELECT *, (SELECT count(*) FROM facts WHERE facts.run_id = entries.run_id) AS n_facts
FROM entries
