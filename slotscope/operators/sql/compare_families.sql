WITH {costed_jobs},
sets AS (SELECT * FROM change_sets WHERE applied_at IS NOT NULL AND verification_plan_json IS NOT NULL),
base AS (SELECT change_set_id, b.query_hash, b.execs AS b_execs, b.bytes_per_exec AS b_bytes, b.slot_ms_per_exec AS b_slot,
                b.p95_ms AS b_p95
         FROM (SELECT change_set_id, unnest(from_json(json_extract(verification_plan_json, '$.families'),
               '[{"query_hash":"VARCHAR","execs":"BIGINT","bytes_per_exec":"DOUBLE","slot_ms_per_exec":"DOUBLE","p95_ms":"BIGINT"}]')) AS b
               FROM sets)),
jt AS (SELECT DISTINCT job_id, region, project_id, t.project_id AS tp, t.dataset_id AS td, t.table_id AS tt
       FROM (SELECT job_id, region, project_id, unnest(referenced_tables) AS t FROM costed) WHERE t IS NOT NULL),
pairs AS (
  SELECT DISTINCT c.change_set_id, jt.region, jt.project_id, jt.job_id FROM sets c
  JOIN jt ON jt.tp = c.target_project AND jt.td = c.target_dataset AND jt.tt = c.target_table
  UNION
  SELECT DISTINCT c.change_set_id, k.region, k.project_id, k.job_id FROM sets c JOIN costed k ON c.target_dataset = 'queries' AND k.query_hash = c.target_table),
m AS (SELECT p.change_set_id, k.* FROM pairs p JOIN costed k USING (region, project_id, job_id) JOIN sets s USING (change_set_id)
      WHERE k.query_hash IS NOT NULL AND k.creation_time >= s.applied_at AND k.creation_time < s.applied_at + INTERVAL 14 DAY),
post AS (SELECT change_set_id, query_hash, count(*) AS execs, avg(total_bytes_billed) AS bytes_per_exec, avg(total_slot_ms) AS slot_ms_per_exec,
                list_sort(list(duration_ms) FILTER (WHERE duration_ms IS NOT NULL))[(count(duration_ms) * 95 + 99) // 100] AS p95_ms
         FROM m GROUP BY ALL),
j AS (SELECT b.*, p.execs, p.bytes_per_exec, p.slot_ms_per_exec, p.p95_ms,
             coalesce(p.execs >= 3 AND b.b_execs >= 3, false) AS comparable
      FROM base b LEFT JOIN post p USING (change_set_id, query_hash)),
per AS (SELECT change_set_id, count(*) FILTER (WHERE comparable) AS compared,
               coalesce(sum((b_bytes - bytes_per_exec) * execs * 30.0 / 14) FILTER (WHERE comparable), 0) AS bytes_delta,
               coalesce(sum((b_slot - slot_ms_per_exec) * execs * 30.0 / 14) FILTER (WHERE comparable), 0) AS slot_delta,
               count(*) FILTER (WHERE comparable AND (bytes_per_exec > b_bytes * 1.15 OR p95_ms > b_p95 * 1.15)) AS regressed
        FROM j GROUP BY change_set_id)
SELECT s.change_set_id, coalesce(compared, 0) AS compared, coalesce(bytes_delta, 0.0) AS bytes_delta,
       coalesce(slot_delta, 0.0) AS slot_delta, coalesce(regressed, 0) AS regressed
FROM sets s LEFT JOIN per USING (change_set_id)
