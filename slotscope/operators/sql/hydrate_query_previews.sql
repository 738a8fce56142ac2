WITH {costed_jobs},
w AS (SELECT * FROM jobs_latest WHERE creation_time >= {as_of} - INTERVAL 90 DAY AND creation_time < {as_of}),
lk AS (SELECT project_id, query_hash, min(query_preview) AS hydrated_preview FROM w
       WHERE query_preview IS NOT NULL AND query_hash IS NOT NULL GROUP BY ALL)
SELECT w.region, w.project_id, w.job_id, w.query_hash, lk.hydrated_preview
FROM w LEFT JOIN lk USING (project_id, query_hash) WHERE w.query_preview IS NULL AND w.query_hash IS NOT NULL
