WITH {costed_jobs},
tables AS (SELECT DISTINCT project_id, dataset_id, table_id FROM table_state_daily
           WHERE snapshot_date = (SELECT max(snapshot_date) FROM table_state_daily) AND table_type = 'BASE TABLE'
             AND coalesce(lower(require_partition_filter), '') <> 'true'),
part AS (SELECT project_id, dataset_id, table_id, min(column_name) AS partition_column FROM columns_daily
         WHERE snapshot_date = (SELECT max(snapshot_date) FROM columns_daily) AND is_partitioning_column = 'YES' GROUP BY ALL),
reads AS (SELECT job_id, region, project_id AS bp, query_preview, unnest(list_distinct(list_filter(referenced_tables, lambda x: x IS NOT NULL))) AS t
          FROM costed WHERE creation_time >= {as_of} - INTERVAL 90 DAY AND creation_time < {as_of})
SELECT p.project_id AS target_project, p.dataset_id AS target_dataset, p.table_id AS target_table, p.partition_column,
       count(*) AS reading_jobs,
       count(*) FILTER (WHERE r.query_preview IS NOT NULL AND NOT contains(lower(r.query_preview), lower(p.partition_column))) AS would_break,
       0.0 AS gross_monthly_savings_usd,
       CASE WHEN count(*) FILTER (WHERE r.query_preview IS NOT NULL AND NOT contains(lower(r.query_preview), lower(p.partition_column))) = 0
            THEN 0.95 ELSE 0.5 END AS confidence_hint
FROM reads r JOIN part p ON r.t.project_id = p.project_id AND r.t.dataset_id = p.dataset_id AND r.t.table_id = p.table_id
JOIN tables tb ON tb.project_id = p.project_id AND tb.dataset_id = p.dataset_id AND tb.table_id = p.table_id
GROUP BY ALL
