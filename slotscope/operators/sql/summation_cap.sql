WITH tc AS ({query:table_costs_monthly}),
j AS (SELECT c.change_set_id, c.source, CAST(c.gross_monthly_savings_usd AS DOUBLE) AS g, tc.table_spend_usd AS s
      FROM change_sets c LEFT JOIN tc ON tc.project_id = c.target_project AND tc.dataset_id = c.target_dataset AND tc.table_id = c.target_table),
k AS (SELECT *, source = 'NATIVE_RECOMMENDER' AND coalesce(s, 0) > 0 AND g > round(s * 0.68, 2) AS capped FROM j)
SELECT change_set_id, CASE WHEN capped THEN round(s * 0.68, 2) ELSE g END AS capped_gross,
       CASE WHEN capped THEN 0.5 ELSE 1.0 END AS d_summation, coalesce(capped, false) AS capped
FROM k
