-- uses: quality_report
SELECT run_id, 'loaded' AS status, 0::BIGINT AS n_inserted, n_valid AS n_ignored
FROM quality_report
WHERE passed
