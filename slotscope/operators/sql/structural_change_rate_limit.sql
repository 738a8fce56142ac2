WITH recent AS (
  SELECT coalesce(target_project, '') AS p, coalesce(target_dataset, '') AS d, coalesce(target_table, '') AS t,
         max(applied_at) AS last_applied_at
  FROM change_sets WHERE apply_class = 3 AND applied_at >= {as_of} - INTERVAL 7 DAY AND applied_at <= {as_of}
  GROUP BY ALL)
SELECT c.change_set_id, r.last_applied_at
FROM change_sets c JOIN recent r
  ON coalesce(c.target_project, '') = r.p AND coalesce(c.target_dataset, '') = r.d AND coalesce(c.target_table, '') = r.t
WHERE c.state IN ('PENDING_REVIEW', 'APPROVED', 'SCHEDULED')
