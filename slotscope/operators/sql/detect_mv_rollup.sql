WITH {costed_jobs},
g AS (SELECT *, list_distinct(list_filter(referenced_tables, lambda x: x IS NOT NULL)) AS ts FROM costed
      WHERE creation_time >= {as_of} - INTERVAL 30 DAY AND creation_time < {as_of}
        AND contains(lower(query_preview), 'group by')),
e AS (SELECT unnest(ts) AS t, coalesce(est_cost_usd, 0) / len(ts) AS share FROM g WHERE len(ts) > 0),
p AS (SELECT t.project_id AS target_project, t.dataset_id AS target_dataset, t.table_id AS target_table,
             count(*) AS group_by_jobs, sum(share) AS cost FROM e GROUP BY ALL HAVING count(*) >= 12)
SELECT target_project, target_dataset, target_table, group_by_jobs, 0.75 * cost AS gross_monthly_savings_usd,
       6.50 AS recurring_monthly_cost_usd, 0.86 AS confidence_hint
FROM p ORDER BY cost DESC, target_project, target_dataset, target_table LIMIT 3
