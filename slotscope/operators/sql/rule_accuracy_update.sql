SELECT rule_id, count(*) AS applies, avg(CAST(realized_over_predicted AS DOUBLE)) AS realized_over_predicted,
       max(applied_at) AS updated_at
FROM (SELECT unnest(rule_ids) AS rule_id, realized_over_predicted, applied_at FROM change_sets
      WHERE state IN ('VERIFIED', 'REGRESSED') AND realized_over_predicted IS NOT NULL)
GROUP BY rule_id
