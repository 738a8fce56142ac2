WITH {costed_jobs}, {principal_directory},
j AS (SELECT c.*, d.director_name AS dn, d.director_email AS de, d.department AS dd, d.principal_type AS pt,
             d.attribution_source AS src
      FROM costed c LEFT JOIN directory d ON lower(c.user_email) = d.email)
SELECT coalesce(dn, 'Unassigned Director') AS director_name, coalesce(de, 'unassigned@company.com') AS director_email,
       coalesce(dd, 'Cross-Functional / Core DW') AS department, project_id,
       count(DISTINCT user_email) AS active_users, count(job_id) AS total_queries,
       round(sum(total_bytes_billed) / power(2, 40), 2) AS total_billed_tb,
       round(sum(total_slot_ms) / 3600000.0, 1) AS total_slot_hours,
       round(sum(est_cost_usd), 2) AS estimated_spend_usd,
       round(sum(CASE WHEN billing_mode = 'ON_DEMAND' THEN est_cost_usd ELSE 0 END), 2) AS on_demand_spend_usd,
       round(sum(CASE WHEN billing_mode = 'RESERVATION' THEN est_cost_usd ELSE 0 END), 2) AS reservation_spend_usd,
       count(*) FILTER (WHERE pt = 'SERVICE_ACCOUNT') AS service_account_queries,
       array_to_string(list_sort(list_distinct(list(coalesce(src, CASE WHEN coalesce(lower(user_email) LIKE '%.gserviceaccount.com', false)
            THEN 'UNMAPPED_SERVICE_ACCOUNT' ELSE 'UNMAPPED_HUMAN' END)))), '+') AS attribution_sources
FROM j GROUP BY ALL
