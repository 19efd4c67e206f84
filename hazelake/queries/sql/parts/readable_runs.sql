-- uses: readable_responses
SELECT * EXCLUDE (body) FROM readable_responses
