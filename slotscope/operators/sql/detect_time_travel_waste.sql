WITH cfg AS ({query:config_row}),
t AS (SELECT project_id, dataset_id, table_id, max(time_travel_physical_bytes) AS time_travel_physical_bytes
      FROM table_state_daily WHERE snapshot_date = (SELECT max(snapshot_date) FROM table_state_daily)
        AND time_travel_physical_bytes > 5 * power(2, 30) GROUP BY ALL),
m AS (SELECT project_id, dataset_id, upper(max(storage_billing_model)) AS billing_model FROM dataset_state_daily
      WHERE snapshot_date = (SELECT max(snapshot_date) FROM dataset_state_daily) GROUP BY ALL)
SELECT t.project_id AS target_project, t.dataset_id AS target_dataset, t.table_id AS target_table,
       t.time_travel_physical_bytes, m.billing_model,
       CASE WHEN m.billing_model = 'PHYSICAL'
            THEN round(t.time_travel_physical_bytes / power(2, 30) * 0.60 * c.storage_physical_active_usd_per_gib, 2)
            ELSE 0.0 END AS gross_monthly_savings_usd, 0.85 AS confidence_hint
FROM t LEFT JOIN m USING (project_id, dataset_id), cfg c
WHERE coalesce(m.billing_model, '') <> 'LOGICAL'
