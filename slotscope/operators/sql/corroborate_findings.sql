WITH k AS (SELECT rule_ids[1] AS rule_id, target_table, change_set_id, source, CAST(confidence AS DOUBLE) AS conf,
                  coalesce(source = 'ANTIPATTERN_AST', false) AS second FROM change_sets),
f AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY second, rule_id, target_table ORDER BY change_set_id) AS rn FROM k) WHERE rn = 1),
p AS (SELECT * FROM f WHERE NOT second), s AS (SELECT * FROM f WHERE second)
SELECT coalesce(p.rule_id, s.rule_id) AS rule_id,
       CASE WHEN p.change_set_id IS NOT NULL THEN p.target_table ELSE s.target_table END AS target_table,
       coalesce(p.change_set_id, s.change_set_id) AS change_set_id,
       CASE WHEN p.change_set_id IS NOT NULL AND s.change_set_id IS NOT NULL THEN 'DUAL_ENGINE'
            WHEN p.change_set_id IS NOT NULL THEN p.source ELSE s.source END AS source,
       CASE WHEN p.change_set_id IS NOT NULL AND s.change_set_id IS NOT NULL THEN greatest(coalesce(p.conf, 0.85), 0.85)
            WHEN p.change_set_id IS NOT NULL THEN p.conf ELSE s.conf END AS confidence_hint
FROM p FULL OUTER JOIN s ON p.rule_id IS NOT DISTINCT FROM s.rule_id AND p.target_table IS NOT DISTINCT FROM s.target_table
