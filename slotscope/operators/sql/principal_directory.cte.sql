-- Shared CTEs: latest HR and service-account rows per email, and the directory.
h AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT lower(trim(user_email)) AS email, *, row_number() OVER (PARTITION BY lower(trim(user_email))
      ORDER BY updated_at DESC NULLS LAST, user_email NULLS FIRST, user_name NULLS FIRST, department NULLS FIRST,
               manager_email NULLS FIRST, director_email NULLS FIRST, director_name NULLS FIRST, cost_center NULLS FIRST) AS rn
    FROM employee_hierarchy WHERE user_email IS NOT NULL) WHERE rn = 1
),
sa AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT lower(trim(service_account_email)) AS email, *, row_number() OVER (PARTITION BY lower(trim(service_account_email))
      ORDER BY updated_at DESC NULLS LAST, service_account_email NULLS FIRST, owner_email NULLS FIRST, owner_team NULLS FIRST,
               director_email NULLS FIRST, director_name NULLS FIRST, application NULLS FIRST, notes NULLS FIRST) AS rn
    FROM service_account_owners WHERE service_account_email IS NOT NULL) WHERE rn = 1
),
directory AS (
SELECT h.email, 'HUMAN' AS principal_type, h.email AS accountable_owner_email, h.director_email, h.director_name,
       'EMPLOYEE_HIERARCHY' AS attribution_source, h.department
FROM h WHERE h.email NOT IN (SELECT email FROM sa)
UNION ALL
SELECT sa.email, 'SERVICE_ACCOUNT', lower(trim(sa.owner_email)),
       coalesce(sa.director_email, oh.director_email), coalesce(sa.director_name, oh.director_name),
       CASE WHEN coalesce(sa.director_name, oh.director_name) IS NULL THEN 'SERVICE_ACCOUNT_OWNER_UNMAPPED_DIRECTOR'
            ELSE 'SERVICE_ACCOUNT_OWNER' END,
       oh.department
FROM sa LEFT JOIN h oh ON oh.email = lower(trim(sa.owner_email))
)
