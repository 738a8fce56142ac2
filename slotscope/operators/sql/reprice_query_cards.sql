WITH fam AS ({query:query_families}),
c AS (SELECT * FROM change_sets WHERE state = 'PENDING_REVIEW' AND target_dataset = 'queries' AND coalesce(len(approvals), 0) = 0),
r AS (SELECT c.change_set_id, c.target_table AS query_hash,
             round(f.est_cost_usd * 30 / 28 * CASE c.rule_ids[1] WHEN 'C4-01' THEN 0.35 WHEN 'C4-03' THEN 0.50
                   WHEN 'C4-04' THEN 0.30 WHEN 'C4-05' THEN 0.40 WHEN 'C4-06' THEN 0.25 WHEN 'C4-07' THEN 0.20
                   WHEN 'C4-08' THEN 0.20 WHEN 'C4-09' THEN 0.20 ELSE 0.25 END, 2) AS new_gross,
             coalesce(CAST(c.recurring_monthly_cost_usd AS DOUBLE), 0) AS rec, coalesce(CAST(c.one_time_apply_cost_usd AS DOUBLE), 0) AS ot
      FROM c JOIN fam f ON f.query_hash = c.target_table)
SELECT change_set_id, query_hash, new_gross, new_gross - rec - ot / 12 AS new_net FROM r
