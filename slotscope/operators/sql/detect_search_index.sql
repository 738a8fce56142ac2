WITH {costed_jobs},
big AS (SELECT DISTINCT project_id, dataset_id, table_id FROM table_state_daily
        WHERE snapshot_date = (SELECT max(snapshot_date) FROM table_state_daily) AND total_logical_bytes > 5 * power(2, 30)),
g AS (SELECT *, list_distinct(list_filter(referenced_tables, lambda x: x IS NOT NULL)) AS ts FROM costed
      WHERE creation_time >= {as_of} - INTERVAL 30 DAY AND creation_time < {as_of}
        AND contains(lower(query_preview), 'where')
        AND (contains(lower(query_preview), 'search(') OR contains(query_preview, ' = '))),
e AS (SELECT unnest(ts) AS t, coalesce(est_cost_usd, 0) / len(ts) AS share FROM g WHERE len(ts) > 0),
p AS (SELECT t.project_id AS target_project, t.dataset_id AS target_dataset, t.table_id AS target_table,
             count(*) AS lookup_jobs, sum(share) AS cost
      FROM e WHERE (t.project_id, t.dataset_id, t.table_id) IN (SELECT (project_id, dataset_id, table_id) FROM big)
      GROUP BY ALL HAVING count(*) >= 10)
SELECT target_project, target_dataset, target_table, lookup_jobs, 0.40 * cost AS gross_monthly_savings_usd,
       5.0 AS recurring_monthly_cost_usd, 0.75 AS confidence_hint
FROM p ORDER BY cost DESC, target_project, target_dataset, target_table LIMIT 5
