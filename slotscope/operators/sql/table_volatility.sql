WITH {costed_jobs},
sizes AS (SELECT project_id, dataset_id, table_id, max(total_logical_bytes) AS logical_bytes
          FROM table_state_daily WHERE snapshot_date = (SELECT max(snapshot_date) FROM table_state_daily) GROUP BY ALL),
w AS (SELECT * FROM costed WHERE creation_time >= {as_of} - INTERVAL 84 DAY AND creation_time < {as_of}),
jt AS (
  SELECT w.region, w.project_id AS billing_project, w.job_id, w.creation_time, w.est_cost_usd,
         t.project_id, t.dataset_id, t.table_id, s.logical_bytes
  FROM (SELECT *, unnest(list_distinct(referenced_tables)) AS t FROM w) w
  LEFT JOIN sizes s ON s.project_id = t.project_id AND s.dataset_id = t.dataset_id AND s.table_id = t.table_id
  WHERE t IS NOT NULL
),
shared AS (
  SELECT *, count(*) OVER j AS n_tables, count(*) FILTER (WHERE coalesce(logical_bytes, 0) <= 0) OVER j AS n_unsized,
         sum(logical_bytes) OVER j AS sum_bytes
  FROM jt WINDOW j AS (PARTITION BY region, billing_project, job_id)
),
weekly AS (
  SELECT project_id, dataset_id, table_id,
         date_trunc('week', creation_time + INTERVAL 1 DAY) - INTERVAL 1 DAY AS week,
         sum(est_cost_usd * CASE WHEN n_unsized = 0 AND sum_bytes > 0 THEN logical_bytes / sum_bytes
                                 ELSE 1.0 / n_tables END) AS week_cost
  FROM shared GROUP BY ALL
)
SELECT project_id, dataset_id, table_id, count(*) AS weeks,
       CASE WHEN count(*) > 1 AND avg(week_cost) <> 0 AND stddev_samp(week_cost) IS NOT NULL
            THEN stddev_samp(week_cost) / avg(week_cost) ELSE 0.0 END AS cv
FROM weekly GROUP BY ALL
