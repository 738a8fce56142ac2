WITH rw AS ({query:table_read_write}),
cfg AS ({query:config_row}),
t AS (SELECT project_id, dataset_id, table_id, max(total_logical_bytes) AS total_logical_bytes,
             max(storage_last_modified) AS storage_last_modified, max(active_logical_bytes) AS a,
             max(long_term_logical_bytes) AS l
      FROM table_state_daily WHERE snapshot_date = (SELECT max(snapshot_date) FROM table_state_daily)
        AND table_type = 'BASE TABLE' AND total_logical_bytes > 10 * power(2, 30)
        AND storage_last_modified < {as_of} - INTERVAL 90 DAY GROUP BY ALL)
SELECT t.project_id AS target_project, t.dataset_id AS target_dataset, t.table_id AS target_table,
       t.total_logical_bytes, t.storage_last_modified,
       a / power(2, 30) * c.storage_logical_active_usd_per_gib + l / power(2, 30) * c.storage_logical_lt_usd_per_gib AS gross_monthly_savings_usd,
       0.4 AS confidence_hint
FROM t LEFT JOIN rw USING (project_id, dataset_id, table_id), cfg c
WHERE coalesce(rw.scan_jobs, 0) = 0
ORDER BY total_logical_bytes DESC, target_project, target_dataset, target_table LIMIT 100
