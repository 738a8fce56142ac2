WITH last AS (SELECT max(snapshot_date) AS d FROM table_partitions_daily),
parts AS (SELECT DISTINCT project_id, dataset_id, table_id, partition_id, total_logical_bytes FROM table_partitions_daily
          WHERE snapshot_date = (SELECT d FROM last) AND NOT contains(dataset_id, 'billing')),
per AS (SELECT project_id, dataset_id, table_id, count(DISTINCT partition_id) AS partitions,
               avg(total_logical_bytes) AS avg_partition_bytes FROM parts GROUP BY ALL
        HAVING count(DISTINCT partition_id) > 1000 AND avg(total_logical_bytes) < 25 * power(2, 20)),
cols AS (SELECT project_id, dataset_id, table_id,
                max(column_name) FILTER (WHERE is_partitioning_column = 'YES' AND column_name <> '_PARTITIONTIME') AS p,
                max(column_name) FILTER (WHERE upper(data_type) IN ('DATE', 'TIMESTAMP', 'DATETIME')
                                         AND NOT starts_with(column_name, '_')) AS t
         FROM columns_daily WHERE snapshot_date = (SELECT max(snapshot_date) FROM columns_daily) GROUP BY ALL)
SELECT per.project_id AS target_project, per.dataset_id AS target_dataset, per.table_id AS target_table, partitions,
       avg_partition_bytes, coalesce(cols.p, cols.t, '_PARTITIONTIME') AS partition_column, 0.70 AS confidence_hint
FROM per LEFT JOIN cols USING (project_id, dataset_id, table_id)
ORDER BY partitions DESC, target_project, target_dataset, target_table LIMIT 5
