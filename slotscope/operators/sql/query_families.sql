WITH {costed_jobs},
f AS (SELECT * FROM costed WHERE creation_time >= {as_of} - INTERVAL 28 DAY AND creation_time < {as_of}
      AND query_hash IS NOT NULL),
proj AS (SELECT query_hash, arg_min(project_id, (-n, project_id)) AS billing_project
         FROM (SELECT query_hash, project_id, count(*) AS n FROM f WHERE project_id IS NOT NULL GROUP BY ALL) GROUP BY query_hash),
usr AS (SELECT query_hash, arg_min(user_email, (-n, user_email)) AS sample_user_email
        FROM (SELECT query_hash, user_email, count(*) AS n FROM f WHERE user_email IS NOT NULL GROUP BY ALL) GROUP BY query_hash),
base AS (
  SELECT query_hash, count(*) AS executions, count(DISTINCT user_email) AS distinct_users,
         sum(total_bytes_billed) AS total_bytes_billed, sum(total_slot_ms) AS total_slot_ms,
         sum(est_cost_usd) AS est_cost_usd,
         sum(CASE WHEN billing_mode = 'ON_DEMAND' THEN est_cost_usd ELSE 0 END) AS est_od_usd,
         sum(CASE WHEN billing_mode = 'RESERVATION' THEN est_cost_usd ELSE 0 END) AS est_resv_usd,
         count(*) FILTER (WHERE billing_mode = 'RESERVATION') AS reservation_executions,
         count(*) FILTER (WHERE cache_hit) AS cache_hits,
         list_sort(list(duration_ms) FILTER (WHERE duration_ms IS NOT NULL)) AS d,
         min(query_preview) AS sample_preview
  FROM f GROUP BY query_hash
)
SELECT b.query_hash, executions, distinct_users, total_bytes_billed, total_slot_ms, est_cost_usd, est_od_usd,
       est_resv_usd, reservation_executions, cache_hits,
       CASE WHEN len(d) > 0 THEN d[greatest(1, CAST((len(d) * 50 + 99) // 100 AS BIGINT))] END AS p50_duration_ms,
       CASE WHEN len(d) > 0 THEN d[greatest(1, CAST((len(d) * 95 + 99) // 100 AS BIGINT))] END AS p95_duration_ms,
       billing_project, sample_user_email, sample_preview
FROM base b LEFT JOIN proj USING (query_hash) LEFT JOIN usr USING (query_hash)
