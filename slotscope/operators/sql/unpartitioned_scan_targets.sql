WITH rw AS ({query:table_read_write}),
cfg AS ({query:config_row}),
t AS (SELECT region, project_id, dataset_id, table_id, max(total_logical_bytes) AS total_logical_bytes
      FROM table_state_daily WHERE snapshot_date = (SELECT max(snapshot_date) FROM table_state_daily)
        AND table_type = 'BASE TABLE' AND NOT contains(table_id, '__slotscope_tmp_') GROUP BY ALL),
c AS (SELECT project_id, dataset_id, table_id, bool_or(is_partitioning_column = 'YES') AS has_part,
             list_sort(list_distinct(list(column_name) FILTER (WHERE upper(data_type) IN ('DATE', 'TIMESTAMP', 'DATETIME')))) AS time_columns,
             bool_or(clustering_ordinal_position IS NOT NULL) AS is_clustered
      FROM columns_daily WHERE snapshot_date = (SELECT max(snapshot_date) FROM columns_daily) GROUP BY ALL)
SELECT t.region, t.project_id, t.dataset_id, t.table_id, t.total_logical_bytes, c.is_clustered, c.time_columns,
       rw.scan_jobs, rw.est_cost_usd_reads, rw.est_od_usd_reads, rw.est_resv_usd_reads
FROM t JOIN c USING (project_id, dataset_id, table_id) LEFT JOIN rw USING (project_id, dataset_id, table_id), cfg
WHERE t.total_logical_bytes >= cfg.partition_candidate_min_bytes AND NOT c.has_part AND len(c.time_columns) > 0
  AND coalesce(rw.scan_jobs, 0) > 0
