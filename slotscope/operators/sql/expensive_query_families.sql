WITH fam AS ({query:query_families}),
top AS (SELECT * FROM fam WHERE est_cost_usd >= 5 ORDER BY est_cost_usd DESC, query_hash LIMIT 100),
reg AS (SELECT query_hash, arg_min(region, (-n, region)) AS sample_region FROM (
          SELECT query_hash, region, count(*) AS n FROM jobs_events
          WHERE creation_time >= {as_of} - INTERVAL 28 DAY AND creation_time < {as_of} AND query_hash IS NOT NULL
            AND region IS NOT NULL GROUP BY ALL) GROUP BY query_hash)
SELECT query_hash, est_cost_usd, executions, sample_preview, billing_project, sample_region FROM top LEFT JOIN reg USING (query_hash)
