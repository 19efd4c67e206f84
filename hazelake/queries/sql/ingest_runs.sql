-- uses: readable_runs as runs, decoded_readings as readings, outcomes
SELECT * FROM outcomes
UNION ALL BY NAME
SELECT run_id, 'failed' AS status FROM feed_payloads ANTI JOIN runs USING (run_id)
