SELECT run_id, job_id, coalesce(logical_date, as_of::DATE) AS run_date, as_of FROM feed_runs
