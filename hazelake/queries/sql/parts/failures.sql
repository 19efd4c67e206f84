-- uses: rule_completeness, rule_accuracy, rule_pair_consistency, rule_time_limits, rule_uniqueness
-- One row per measurement and rule that it fails.
SELECT run_id, record_pos, value_pos, 'completeness' AS rule FROM rule_completeness
UNION SELECT run_id, record_pos, value_pos, 'accuracy' FROM rule_accuracy
UNION SELECT run_id, p1_record_pos, p1_value_pos, 'consistency' FROM rule_pair_consistency
UNION SELECT run_id, p2_record_pos, p2_value_pos, 'consistency' FROM rule_pair_consistency
UNION SELECT run_id, record_pos, value_pos, if(problem = 'stale', 'freshness', 'consistency')
    FROM rule_time_limits
UNION SELECT run_id, record_pos, value_pos, 'uniqueness' FROM rule_uniqueness
