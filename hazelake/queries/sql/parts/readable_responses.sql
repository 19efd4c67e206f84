SELECT run_id, job_id, coalesce(logical_date, as_of::DATE) AS run_date, as_of, body
FROM feed_payloads
WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' END
