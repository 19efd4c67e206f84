-- uses: failures, rules
WITH reasons AS (
    SELECT run_id, record_pos, value_pos, string_agg(rule, ',' ORDER BY rule_order) AS reject_reasons
    FROM failures JOIN rules USING (rule)
    GROUP BY ALL
)
SELECT *, reject_reasons IS NULL AS is_valid
FROM normalize_readings
JOIN runs USING (run_id)
LEFT JOIN reasons USING (run_id, record_pos, value_pos)
