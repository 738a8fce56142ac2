WITH {costed_jobs},
w AS (SELECT lower(trim(user_email)) AS user_email FROM jobs_latest
      WHERE creation_time >= {as_of} - INTERVAL 30 DAY AND creation_time < {as_of}
        AND user_email IS NOT NULL AND NOT lower(user_email) LIKE '%.gserviceaccount.com'),
c AS (SELECT user_email, count(*) AS jobs FROM w GROUP BY user_email)
SELECT CAST(row_number() OVER (ORDER BY jobs DESC, user_email) AS INTEGER) AS rank, user_email, jobs
FROM c ORDER BY jobs DESC, user_email LIMIT 150
