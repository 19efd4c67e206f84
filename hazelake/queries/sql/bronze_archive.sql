-- uses: readable_responses
SELECT run_id, run_date, as_of, strlen(body) AS n_bytes, sha256(body) AS body_sha256
FROM readable_responses
