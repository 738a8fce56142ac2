WITH {costed_jobs},
p AS (SELECT project_id, count(*) AS queries, sum(total_bytes_billed) / power(2, 40) AS tib_billed,
             sum(total_slot_ms) / 3600000.0 AS slot_hours, count(DISTINCT user_email) AS users
      FROM jobs_latest WHERE job_type = 'QUERY' AND creation_time >= {as_of} - INTERVAL 30 DAY AND creation_time < {as_of}
      GROUP BY project_id)
SELECT CAST(row_number() OVER (ORDER BY queries DESC, tib_billed DESC NULLS LAST, project_id) AS INTEGER) AS rank,
       project_id, queries, tib_billed, slot_hours, users
FROM p ORDER BY rank LIMIT 10
