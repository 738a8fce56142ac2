WITH {costed_jobs},
present AS (SELECT DISTINCT project_id, dataset_id, table_id FROM table_state_daily
            WHERE snapshot_date = (SELECT max(snapshot_date) FROM table_state_daily)),
g AS (SELECT *, list_distinct(list_filter(referenced_tables, lambda x: x IS NOT NULL)) AS ts FROM costed
      WHERE creation_time >= {as_of} - INTERVAL 30 DAY AND creation_time < {as_of}
        AND contains(lower(query_preview), ' join ')),
e AS (SELECT unnest(ts) AS t, coalesce(est_cost_usd, 0) / len(ts) AS share, billing_mode, total_slot_ms FROM g WHERE len(ts) > 0),
p AS (SELECT t.project_id AS target_project, t.dataset_id AS target_dataset, t.table_id AS target_table,
             count(*) AS join_jobs, sum(total_slot_ms) / 3600000.0 AS slot_hours,
             sum(CASE WHEN billing_mode = 'RESERVATION' THEN share ELSE 0 END) AS resv
      FROM e WHERE (t.project_id, t.dataset_id, t.table_id) IN (SELECT (project_id, dataset_id, table_id) FROM present)
      GROUP BY ALL HAVING count(*) >= 15 AND sum(total_slot_ms) / 3600000.0 > 2)
SELECT target_project, target_dataset, target_table, join_jobs, slot_hours, 0.07 * resv AS gross_monthly_savings_usd,
       0.70 AS confidence_hint
FROM p ORDER BY resv DESC, target_project, target_dataset, target_table LIMIT 10
