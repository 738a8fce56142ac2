WITH u AS ({query:unpartitioned_scan_targets}),
cfg AS ({query:config_row}),
m AS (SELECT *, coalesce(est_od_usd_reads, 0) / 3 AS od, coalesce(est_resv_usd_reads, 0) / 3 AS rv FROM u)
SELECT 'C3-01' AS rule_id, 3 AS apply_class, project_id AS target_project, dataset_id AS target_dataset,
       table_id AS target_table, time_columns[1] AS partition_column, 0.85 * od + 0.85 * rv AS gross_monthly_savings_usd,
       total_logical_bytes / power(2, 40) * cfg.on_demand_usd_per_tib AS one_time_apply_cost_usd, 0.75 AS confidence_hint
FROM m, cfg WHERE od + rv >= 5
ORDER BY gross_monthly_savings_usd DESC, target_project, target_dataset, target_table LIMIT 200
