WITH {costed_jobs},
w AS (SELECT * FROM costed WHERE creation_time >= {as_of} - INTERVAL 14 DAY AND creation_time < {as_of}),
jt AS (SELECT DISTINCT job_id, region, project_id, t.project_id AS tp, t.dataset_id AS td, t.table_id AS tt
       FROM (SELECT job_id, region, project_id, unnest(referenced_tables) AS t FROM w) WHERE t IS NOT NULL),
pairs AS (
  SELECT DISTINCT c.change_set_id, jt.region, jt.project_id, jt.job_id FROM change_sets c
  JOIN jt ON jt.tp = c.target_project AND jt.td = c.target_dataset AND jt.tt = c.target_table
  UNION
  SELECT DISTINCT c.change_set_id, w.region, w.project_id, w.job_id FROM change_sets c JOIN w ON c.target_dataset = 'queries' AND w.query_hash = c.target_table),
m AS (SELECT p.change_set_id, w.* FROM pairs p JOIN w USING (region, project_id, job_id) WHERE w.query_hash IS NOT NULL)
SELECT change_set_id, query_hash, count(*) AS execs, avg(total_bytes_billed) AS bytes_per_exec,
       avg(total_slot_ms) AS slot_ms_per_exec,
       list_sort(list(duration_ms) FILTER (WHERE duration_ms IS NOT NULL))[(count(duration_ms) * 95 + 99) // 100] AS p95_ms,
       count(*) FILTER (WHERE billing_mode = 'ON_DEMAND') AS od_execs,
       avg(total_bytes_billed) FILTER (WHERE billing_mode = 'ON_DEMAND') AS od_bytes_per_exec,
       count(*) FILTER (WHERE billing_mode = 'RESERVATION') AS resv_execs,
       avg(total_slot_ms) FILTER (WHERE billing_mode = 'RESERVATION') AS resv_slot_ms_per_exec,
       avg(slot_rate_usd) FILTER (WHERE billing_mode = 'RESERVATION') AS resv_slot_rate_usd
FROM m GROUP BY ALL
