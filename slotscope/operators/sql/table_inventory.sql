WITH t AS (SELECT project_id, dataset_id, table_id, max(total_logical_bytes) AS lb, max(total_physical_bytes) AS pb
           FROM table_state_daily WHERE snapshot_date = (SELECT max(snapshot_date) FROM table_state_daily) GROUP BY ALL),
c AS (SELECT project_id, dataset_id, table_id,
             min(column_name) FILTER (WHERE is_partitioning_column = 'YES') AS partition_column,
             list_sort(list_distinct(list({'o': clustering_ordinal_position, 'n': column_name})
                       FILTER (WHERE clustering_ordinal_position IS NOT NULL))) AS cl
      FROM columns_daily WHERE snapshot_date = (SELECT max(snapshot_date) FROM columns_daily) GROUP BY ALL),
m AS (SELECT project_id, dataset_id, max(storage_billing_model) AS billing_model FROM dataset_state_daily
      WHERE snapshot_date = (SELECT max(snapshot_date) FROM dataset_state_daily) GROUP BY ALL)
SELECT t.project_id, t.dataset_id, t.table_id, round(lb / power(2, 20), 2) AS logical_mb, round(pb / power(2, 20), 2) AS physical_mb,
       c.partition_column, coalesce([x.n FOR x IN c.cl], []) AS cluster_columns, m.billing_model
FROM t LEFT JOIN c USING (project_id, dataset_id, table_id) LEFT JOIN m USING (project_id, dataset_id)
