WITH {costed_jobs},
h AS (SELECT * FROM costed WHERE creation_time >= {as_of} - INTERVAL 30 DAY AND creation_time < {as_of}
        AND total_slot_ms > 5000000)
SELECT project_id AS target_project, count(DISTINCT job_id) AS heavy_jobs,
       0.08 * sum(CASE WHEN billing_mode = 'RESERVATION' THEN coalesce(est_cost_usd, 0) ELSE 0 END) AS gross_monthly_savings_usd,
       0.80 AS confidence_hint
FROM h GROUP BY project_id HAVING count(DISTINCT job_id) >= 10
