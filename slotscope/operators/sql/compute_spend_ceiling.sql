WITH {costed_jobs},
w AS (SELECT * FROM costed WHERE creation_time >= {as_of} - INTERVAL 30 DAY AND creation_time < {as_of}),
p AS (
  SELECT project_id,
         sum(CASE WHEN billing_mode = 'ON_DEMAND' THEN coalesce(est_cost_usd, 0) ELSE 0 END) AS od_usd,
         sum(CASE WHEN billing_mode = 'RESERVATION' THEN coalesce(est_cost_usd, 0) ELSE 0 END) AS resv_usd
  FROM w GROUP BY project_id
)
SELECT project_id, od_usd, resv_usd, od_usd + resv_usd AS total_usd FROM p
UNION ALL
SELECT NULL, coalesce(sum(od_usd), 0), coalesce(sum(resv_usd), 0), coalesce(sum(od_usd), 0) + coalesce(sum(resv_usd), 0) FROM p
