SELECT 'class' AS dimension, CAST(apply_class AS VARCHAR) AS value, state, count(*) AS n FROM change_sets GROUP BY ALL
UNION ALL
SELECT 'rule', r, state, count(DISTINCT change_set_id)
FROM (SELECT unnest(rule_ids) AS r, state, change_set_id FROM change_sets) GROUP BY ALL
