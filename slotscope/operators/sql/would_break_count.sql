WITH {costed_jobs},
part AS (SELECT project_id, dataset_id, table_id, min(column_name) AS partition_column FROM columns_daily
         WHERE snapshot_date = (SELECT max(snapshot_date) FROM columns_daily) AND is_partitioning_column = 'YES' GROUP BY ALL),
reads AS (SELECT query_preview, unnest(list_distinct(list_filter(referenced_tables, lambda x: x IS NOT NULL))) AS t
          FROM jobs_latest WHERE creation_time >= {as_of} - INTERVAL 30 DAY AND creation_time < {as_of})
SELECT p.project_id, p.dataset_id, p.table_id, count(*) AS jobs,
       count(*) FILTER (WHERE r.query_preview IS NULL OR NOT contains(lower(r.query_preview), lower(p.partition_column))) AS would_break
FROM reads r JOIN part p ON r.t.project_id = p.project_id AND r.t.dataset_id = p.dataset_id AND r.t.table_id = p.table_id
GROUP BY ALL
