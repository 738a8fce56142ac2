WITH {costed_jobs},
j AS (SELECT region, project_id, job_id, coalesce(lower(trim(user_email)), '') AS e, coalesce(lower(query_preview), '') AS s FROM jobs_latest),
k AS (SELECT *, contains(e, 'looker') OR contains(s, 'looker') OR contains(e, 'tableau') OR contains(e, 'powerbi') AS bi,
             contains(e, 'dbt') OR contains(s, 'dbt') OR contains(e, 'dataform') OR contains(s, 'dataform') AS dbt,
             ends_with(e, '.gserviceaccount.com') OR contains(e, 'airflow') OR contains(e, 'composer') OR contains(e, 'etl')
               OR contains(e, 'pipeline') OR contains(e, 'svc-') OR contains(e, 'sa-') AS etl FROM j)
SELECT region, project_id, job_id,
       CASE WHEN bi THEN 'BI_DASHBOARD' WHEN dbt THEN 'DBT_PIPELINE' WHEN etl THEN 'SERVICE_ACCOUNT_ETL' ELSE 'HUMAN_AD_HOC' END AS actor_code,
       CASE WHEN bi THEN 'EXEMPT_ROUTE_TO_MV_AND_BI_CACHE' WHEN dbt THEN 'EXEMPT_PRODUCTION_PIPELINE'
            WHEN etl THEN 'EXEMPT_PRODUCTION_SERVICE_ACCOUNT' ELSE 'ENFORCE_50GB_COST_GUARDRAIL' END AS guardrail_policy
FROM k
