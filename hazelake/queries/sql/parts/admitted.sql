-- uses: quality_report
SELECT * FROM checked WHERE is_valid AND run_id IN (SELECT run_id FROM quality_report WHERE passed)
