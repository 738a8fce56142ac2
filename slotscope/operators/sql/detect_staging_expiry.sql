WITH rw AS ({query:table_read_write}),
cfg AS ({query:config_row}),
t AS (SELECT project_id, dataset_id, table_id, sum(coalesce(active_logical_bytes, 0)) AS active
      FROM (SELECT DISTINCT * FROM table_state_daily WHERE snapshot_date = (SELECT max(snapshot_date) FROM table_state_daily))
      WHERE regexp_matches(lower(dataset_id), 'staging|scratch|tmp|temp|sandbox') AND expiration_timestamp IS NULL
        AND table_type = 'BASE TABLE' AND table_created < {as_of} - INTERVAL 30 DAY
      GROUP BY ALL),
d AS (SELECT t.project_id, t.dataset_id, count(*) AS tables_no_expiry, CAST(sum(active) AS BIGINT) AS active_logical_bytes,
             bool_and(rw.last_read_at IS NULL) AS unread
      FROM t LEFT JOIN rw USING (project_id, dataset_id, table_id) GROUP BY ALL)
SELECT project_id AS target_project, dataset_id AS target_dataset, tables_no_expiry, active_logical_bytes, unread,
       active_logical_bytes / power(2, 30) * c.storage_logical_active_usd_per_gib AS gross_monthly_savings_usd,
       CASE WHEN unread THEN 0.7 ELSE 0.5 END AS confidence_hint
FROM d, cfg c WHERE active_logical_bytes > power(2, 30)
