-- uses: quality_report, run_folders
WITH main_rules AS (
    SELECT run_id, rule AS main_rule
    FROM failures JOIN rules USING (rule)
    GROUP BY run_id, rule, rule_order
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY count(*) DESC, rule_order) = 1
)
SELECT
    run_id, pass_rate, n_rejected, n_valid AS n_withheld, main_rule,
    if(n_rejected > 0, 'silver/quarantine/' || by_day, NULL) AS quarantine_path
FROM quality_report JOIN run_folders USING (run_id) LEFT JOIN main_rules USING (run_id)
WHERE NOT passed
