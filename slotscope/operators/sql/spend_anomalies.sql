WITH {costed_jobs},
h AS (SELECT project_id, CAST(creation_time AS DATE) AS day, query_hash, sum(coalesce(est_cost_usd, 0)) AS usd
      FROM costed WHERE creation_time < {as_of} GROUP BY ALL),
spend AS (SELECT project_id, day, sum(usd) AS usd FROM h GROUP BY ALL),
grid AS (SELECT s.project_id, s.day, s.usd AS spend_usd, coalesce(b.usd, 0) AS earlier
         FROM spend s CROSS JOIN range(1, 29) AS r(back) LEFT JOIN spend b ON b.project_id = s.project_id AND b.day = s.day - CAST(r.back AS INTEGER)
         WHERE s.day >= CAST({as_of} - INTERVAL 62 DAY AS DATE)),
judged AS (SELECT project_id, day, spend_usd, median(earlier) AS usual_usd FROM grid GROUP BY ALL)
SELECT project_id, day, spend_usd, usual_usd,
       (SELECT query_hash FROM h WHERE h.project_id = j.project_id AND h.day = j.day AND query_hash IS NOT NULL
        ORDER BY usd DESC, query_hash LIMIT 1) AS top_query_hash
FROM judged j WHERE spend_usd >= 50 AND spend_usd > 3 * usual_usd
