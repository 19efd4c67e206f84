FROM (VALUES
    (1, 'completeness'), (2, 'accuracy'), (3, 'consistency'), (4, 'freshness'), (5, 'uniqueness')
) AS listed(rule_order, rule)
