WITH {costed_jobs}, {principal_directory},
j AS (SELECT c.*, lower(c.user_email) AS e, d.email AS d_email, d.accountable_owner_email, d.attribution_source
      FROM costed c LEFT JOIN directory d ON lower(c.user_email) = d.email
      WHERE c.creation_time >= {as_of} - INTERVAL 90 DAY AND c.creation_time < {as_of}
        AND lower(c.user_email) LIKE '%.gserviceaccount.com')
SELECT e AS service_account_email,
       CASE WHEN d_email IS NULL THEN 'NO_OWNER_MAPPING' ELSE 'OWNER_HAS_NO_DIRECTOR' END AS mapping_status,
       min(accountable_owner_email) AS owner_email, count(*) AS queries_90d, round(sum(est_cost_usd), 2) AS est_spend_usd_90d,
       list_sort(list_distinct(list(project_id) FILTER (WHERE project_id IS NOT NULL)))[1:5] AS projects,
       max(creation_time) AS last_seen_at
FROM j WHERE d_email IS NULL OR attribution_source = 'SERVICE_ACCOUNT_OWNER_UNMAPPED_DIRECTOR'
GROUP BY ALL
