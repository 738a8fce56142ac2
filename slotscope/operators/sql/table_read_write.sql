WITH {costed_jobs},
sizes AS (SELECT project_id, dataset_id, table_id, max(total_logical_bytes) AS logical_bytes
          FROM table_state_daily WHERE snapshot_date = (SELECT max(snapshot_date) FROM table_state_daily) GROUP BY ALL),
w AS (SELECT * FROM costed WHERE creation_time >= {as_of} - INTERVAL 90 DAY AND creation_time < {as_of}),
jt AS (
  SELECT w.region, w.project_id AS billing_project, w.job_id, w.user_email, w.creation_time, w.total_bytes_billed,
         w.billing_mode, w.est_cost_usd, t.project_id, t.dataset_id, t.table_id, s.logical_bytes
  FROM (SELECT *, unnest(list_distinct(referenced_tables)) AS t FROM w) w
  LEFT JOIN sizes s ON s.project_id = t.project_id AND s.dataset_id = t.dataset_id AND s.table_id = t.table_id
  WHERE t IS NOT NULL
),
shared AS (
  SELECT *, count(*) OVER j AS n_tables,
         count(*) FILTER (WHERE coalesce(logical_bytes, 0) <= 0) OVER j AS n_unsized,
         sum(logical_bytes) OVER j AS sum_bytes
  FROM jt WINDOW j AS (PARTITION BY region, billing_project, job_id)
),
reads AS (
  SELECT project_id, dataset_id, table_id, count(*) AS scan_jobs, count(DISTINCT user_email) AS distinct_readers,
         sum(est_cost_usd * share) AS est_cost_usd_reads,
         sum(CASE WHEN billing_mode = 'ON_DEMAND' THEN est_cost_usd * share ELSE 0 END) AS est_od_usd_reads,
         sum(CASE WHEN billing_mode = 'RESERVATION' THEN est_cost_usd * share ELSE 0 END) AS est_resv_usd_reads,
         sum(total_bytes_billed * share) AS bytes_billed_reads_attr,
         count(*) FILTER (WHERE n_tables > 1) AS multi_table_jobs,
         list_sort(list_distinct(list(billing_project) FILTER (WHERE billing_project IS NOT NULL)))[1:5] AS billing_projects,
         max(creation_time) AS last_read_at
  FROM (SELECT *, CASE WHEN n_unsized = 0 AND sum_bytes > 0 THEN logical_bytes / sum_bytes ELSE 1.0 / n_tables END AS share
        FROM shared) GROUP BY ALL
),
writes AS (
  SELECT destination_table.project_id AS project_id, destination_table.dataset_id AS dataset_id,
         destination_table.table_id AS table_id, count(*) AS write_jobs, max(creation_time) AS last_write_at
  FROM jobs_latest
  WHERE creation_time >= {as_of} - INTERVAL 90 DAY AND creation_time < {as_of}
    AND destination_table.table_id IS NOT NULL AND statement_type IS NOT NULL AND statement_type <> 'SCRIPT'
  GROUP BY ALL
)
SELECT coalesce(r.project_id, w.project_id) AS project_id, coalesce(r.dataset_id, w.dataset_id) AS dataset_id,
       coalesce(r.table_id, w.table_id) AS table_id, scan_jobs, distinct_readers, est_cost_usd_reads, est_od_usd_reads,
       est_resv_usd_reads, bytes_billed_reads_attr, multi_table_jobs, billing_projects, last_read_at, write_jobs,
       last_write_at
FROM reads r FULL OUTER JOIN writes w
  ON r.project_id = w.project_id AND r.dataset_id = w.dataset_id AND r.table_id = w.table_id
