-- uses: readable_responses
SELECT
    run_id,
    CASE WHEN n IS NULL THEN 'failed' WHEN n = 0 THEN 'empty' ELSE 'read' END AS status,
    n::INTEGER AS n_readings
FROM feed_payloads
LEFT JOIN (SELECT run_id, json_array_length(body) AS n FROM readable_responses) USING (run_id)
