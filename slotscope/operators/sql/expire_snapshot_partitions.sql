SELECT 'table_state_daily' AS target, snapshot_date, count(*) AS rows FROM table_state_daily
  WHERE snapshot_date >= CAST({as_of} AS DATE) - 400 GROUP BY ALL
UNION ALL SELECT 'columns_daily', snapshot_date, count(*) FROM columns_daily WHERE snapshot_date >= CAST({as_of} AS DATE) - 120 GROUP BY ALL
UNION ALL SELECT 'table_partitions_daily', snapshot_date, count(*) FROM table_partitions_daily WHERE snapshot_date >= CAST({as_of} AS DATE) - 90 GROUP BY ALL
UNION ALL SELECT 'dataset_state_daily', snapshot_date, count(*) FROM dataset_state_daily WHERE snapshot_date >= CAST({as_of} AS DATE) - 400 GROUP BY ALL
UNION ALL SELECT 'object_state_raw_daily', snapshot_date, count(*) FROM object_state_raw_daily WHERE snapshot_date >= CAST({as_of} AS DATE) - 180 GROUP BY ALL
