WITH {costed_jobs},
t AS (SELECT DISTINCT * FROM table_state_daily WHERE snapshot_date = (SELECT max(snapshot_date) FROM table_state_daily)),
s AS (
  SELECT region, project_id, dataset_id,
         sum(active_logical_bytes) AS al, sum(long_term_logical_bytes) AS ll, sum(active_physical_bytes) AS ap,
         sum(long_term_physical_bytes) AS lp, sum(time_travel_physical_bytes) AS tt, sum(fail_safe_physical_bytes) AS fs
  FROM t GROUP BY ALL
)
SELECT region, project_id, dataset_id,
       CASE WHEN ap + lp <> 0 THEN (al + ll) / (ap + lp) END AS compression_ratio,
       al / power(2, 30) * c.storage_logical_active_usd_per_gib + ll / power(2, 30) * c.storage_logical_lt_usd_per_gib AS logical_monthly_usd,
       (ap + tt + fs) / power(2, 30) * c.storage_physical_active_usd_per_gib + lp / power(2, 30) * c.storage_physical_lt_usd_per_gib AS physical_monthly_usd,
       (al / power(2, 30) * c.storage_logical_active_usd_per_gib + ll / power(2, 30) * c.storage_logical_lt_usd_per_gib)
       - ((ap + tt + fs) / power(2, 30) * c.storage_physical_active_usd_per_gib + lp / power(2, 30) * c.storage_physical_lt_usd_per_gib) AS monthly_saving_usd
FROM s, cfg c
