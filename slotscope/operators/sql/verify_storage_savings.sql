WITH cfg AS ({query:config_row}),
sizes AS (SELECT snapshot_date, project_id, dataset_id, table_id, max(total_logical_bytes) AS size
          FROM (SELECT snapshot_date, project_id, dataset_id, table_id, total_logical_bytes FROM table_state_archive
                UNION ALL SELECT snapshot_date, project_id, dataset_id, table_id, total_logical_bytes FROM table_state_daily) GROUP BY ALL),
c AS (SELECT change_set_id, applied_at, target_project AS p, target_dataset AS d, target_table AS t, CAST(gross_monthly_savings_usd AS DOUBLE) AS predicted
      FROM change_sets WHERE applied_at IS NOT NULL AND savings_basis = 'STORAGE' AND target_dataset IS DISTINCT FROM 'queries'),
b AS (SELECT c.*, (SELECT size FROM sizes s WHERE s.project_id = p AND s.dataset_id = d AND s.table_id = t AND size IS NOT NULL
                   AND s.snapshot_date < CAST(applied_at AS DATE) ORDER BY s.snapshot_date DESC LIMIT 1) AS base_bytes FROM c),
n AS (SELECT b.*, CASE WHEN base_bytes IS NULL OR s.snapshot_date IS NOT NULL THEN s.size ELSE 0 END AS current_bytes
      FROM b LEFT JOIN sizes s ON s.project_id = p AND s.dataset_id = d AND s.table_id = t
                              AND s.snapshot_date = (SELECT max(snapshot_date) FROM table_state_daily)),
m AS (SELECT n.*, round(greatest(0, base_bytes - current_bytes) / 1073741824.0 * storage_logical_active_usd_per_gib, 2) AS realized
      FROM n CROSS JOIN cfg)
SELECT change_set_id, base_bytes, current_bytes, CASE WHEN base_bytes IS NOT NULL AND current_bytes IS NOT NULL THEN realized END AS realized_monthly_usd,
       CASE WHEN base_bytes IS NULL OR current_bytes IS NULL THEN NULL WHEN predicted > 0 THEN round(realized / predicted, 3) ELSE 1 END AS realized_over_predicted
FROM m
