WITH {costed_jobs},
w AS (SELECT * FROM jobs_latest WHERE creation_time >= {as_of} - INTERVAL 90 DAY AND creation_time < {as_of}
        AND destination_table.table_id IS NOT NULL AND user_email IS NOT NULL),
cnt AS (SELECT destination_table.project_id AS p, destination_table.dataset_id AS d, destination_table.table_id AS t,
               lower(user_email) AS writer, count(*) AS n FROM w GROUP BY ALL),
top AS (SELECT p, d, t, arg_min(writer, (-n, writer)) AS top_writer FROM cnt GROUP BY ALL),
sa AS (SELECT email, owner FROM (SELECT lower(trim(service_account_email)) AS email, lower(trim(owner_email)) AS owner,
              row_number() OVER (PARTITION BY lower(trim(service_account_email)) ORDER BY updated_at DESC NULLS LAST,
                service_account_email NULLS FIRST, owner_email NULLS FIRST, owner_team NULLS FIRST, director_email NULLS FIRST,
                director_name NULLS FIRST, application NULLS FIRST, notes NULLS FIRST) AS rn
              FROM service_account_owners WHERE service_account_email IS NOT NULL) WHERE rn = 1)
SELECT c.change_set_id,
       CASE WHEN top.top_writer IS NULL THEN 'data-platform-admin@company.com' WHEN sa.owner IS NOT NULL THEN sa.owner
            WHEN ends_with(top.top_writer, '.gserviceaccount.com') THEN 'data-platform-admin@company.com' ELSE top.top_writer END AS owner_principal,
       CASE WHEN top.top_writer IS NULL THEN 'DEFAULT' WHEN sa.owner IS NOT NULL THEN 'SA_OWNER'
            WHEN ends_with(top.top_writer, '.gserviceaccount.com') THEN 'DEFAULT' ELSE 'TOP_WRITER' END AS owner_source
FROM change_sets c LEFT JOIN top ON top.p = c.target_project AND top.d = c.target_dataset AND top.t = c.target_table
LEFT JOIN sa ON sa.email = top.top_writer
