WITH fam AS ({query:query_families}),
p AS (SELECT query_hash, detected_at, regexp_replace(pattern_name, '^\s+|\s+$', '', 'g') AS pattern FROM ast_findings),
named AS (SELECT pattern, rule_id, ratio FROM (VALUES
  ('SimpleSelectStar', 'C4-01', 0.35), ('OrderByWithoutLimit', 'C4-09', 0.20), ('CTEsEvalMultipleTimes', 'C4-AST-MULTI-CTE', 0.35),
  ('LatestRecordWithAnalyticFun', 'C4-AST-ANALYTIC-LATEST', 0.40), ('SemiJoinWithoutAgg', 'C4-AST-SEMIJOIN', 0.25),
  ('DynamicPredicate', 'C4-AST-DYN-PRED', 0.45), ('StringComparison', 'C4-AST-STR-CMP', 0.20),
  ('WhereOrder', 'C4-AST-WHERE-ORDER', 0.15)) AS v(pattern, rule_id, ratio)),
r AS (SELECT p.query_hash, p.detected_at, coalesce(n.ratio, 0.25)::DOUBLE AS ratio,
             coalesce(n.rule_id, 'C4-AST-' || coalesce(nullif(left(regexp_replace(upper(p.pattern), '[^A-Z0-9_]', '', 'g'), 16), ''), 'PATTERN')) AS rule_id
      FROM p LEFT JOIN named n USING (pattern) WHERE p.pattern <> '')
SELECT r.query_hash, r.rule_id, max(ratio) AS reduction_ratio, coalesce(any_value(est_cost_usd), 0) * 30 / 28 * max(ratio) AS gross_monthly_savings_usd,
       coalesce(any_value(est_od_usd), 0) * 30 / 28 * max(ratio) AS od_part, coalesce(any_value(est_resv_usd), 0) * 30 / 28 * max(ratio) AS resv_part,
       'query:' || r.query_hash AS pool_key, max(detected_at) AS last_detected_at
FROM r JOIN fam USING (query_hash) GROUP BY r.query_hash, r.rule_id
