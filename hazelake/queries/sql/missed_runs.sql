SELECT
    job_id, created_at AS gap_start,
    lead(created_at) OVER (PARTITION BY job_id ORDER BY created_at) AS gap_end,
    round(epoch(gap_end - gap_start) / 900)::BIGINT - 1 AS n_missed
FROM (SELECT DISTINCT job_id, created_at FROM quality_log)
QUALIFY n_missed >= 1
