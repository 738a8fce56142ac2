WITH {costed_jobs},
w AS (SELECT *, lower(coalesce(user_email, '')) AS e FROM costed
      WHERE creation_time >= {as_of} - INTERVAL 30 DAY AND creation_time < {as_of}),
h AS (SELECT * FROM w WHERE NOT (e LIKE '%.gserviceaccount.com' OR e LIKE '%airflow%' OR e LIKE '%dbt%'
      OR e LIKE '%dataform%' OR e LIKE '%composer%' OR e LIKE '%etl%' OR e LIKE '%svc%' OR e LIKE '%looker%')),
p AS (
  SELECT project_id, count(*) AS human_queries,
         count(*) FILTER (WHERE billing_mode = 'ON_DEMAND' AND total_bytes_billed > 53687091200) AS over_cap_queries,
         coalesce(sum(total_bytes_billed - 53687091200) FILTER (WHERE billing_mode = 'ON_DEMAND' AND total_bytes_billed > 53687091200), 0) AS excess_bytes
  FROM h GROUP BY project_id
)
SELECT project_id AS target_project, human_queries, over_cap_queries, CAST(excess_bytes AS BIGINT) AS excess_bytes,
       excess_bytes / power(2, 40) * c.on_demand_usd_per_tib AS gross_monthly_savings_usd, 0.92 AS confidence_hint
FROM p, cfg c WHERE human_queries > 0
