WITH {costed_jobs}, {principal_directory},
pending AS ({query:pending_review}),
jd AS (SELECT c.job_id, c.query_hash, c.user_email, c.referenced_tables, c.total_bytes_billed,
              d.director_name AS dn, d.department AS dd, d.attribution_source AS src
       FROM costed c LEFT JOIN directory d ON lower(c.user_email) = d.email),
tg AS (SELECT t.project_id AS tp, t.dataset_id AS td, t.table_id AS tt, coalesce(dn, 'Central Data Platform') AS director_name,
              coalesce(dd, 'Platform Infrastructure') AS department, count(dn) AS directed,
              count(DISTINCT user_email) AS team_readers_count, count(*) AS team_queries_count,
              round(sum(total_bytes_billed) / power(2, 30), 2) AS team_billed_gb,
              nullif(array_to_string(list_sort(list_distinct(list(src) FILTER (WHERE src IS NOT NULL))), '+'), '') AS attribution_source
       FROM (SELECT *, unnest(referenced_tables) AS t FROM jd) WHERE t IS NOT NULL GROUP BY ALL),
tw AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY tp, td, tt ORDER BY directed DESC, team_queries_count DESC, director_name) AS rn FROM tg) WHERE rn = 1),
qg AS (SELECT query_hash, coalesce(dn, 'Central Data Platform') AS director_name, coalesce(dd, 'Platform Infrastructure') AS department,
              count(dn) AS directed, count(DISTINCT user_email) AS team_readers_count, count(*) AS team_queries_count,
              round(sum(total_bytes_billed) / power(2, 30), 2) AS team_billed_gb,
              nullif(array_to_string(list_sort(list_distinct(list(src) FILTER (WHERE src IS NOT NULL))), '+'), '') AS attribution_source
       FROM jd WHERE query_hash IS NOT NULL GROUP BY ALL),
qw AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY query_hash ORDER BY directed DESC, team_queries_count DESC, director_name) AS rn FROM qg) WHERE rn = 1)
SELECT p.change_set_id,
       CASE WHEN tw.tp IS NOT NULL THEN tw.director_name WHEN qw.query_hash IS NOT NULL THEN qw.director_name ELSE 'Central Data Platform' END AS director_name,
       CASE WHEN tw.tp IS NOT NULL THEN tw.department WHEN qw.query_hash IS NOT NULL THEN qw.department ELSE 'Platform Infrastructure' END AS department,
       CASE WHEN tw.tp IS NOT NULL THEN tw.team_readers_count WHEN qw.query_hash IS NOT NULL THEN qw.team_readers_count ELSE 0 END AS team_readers_count,
       CASE WHEN tw.tp IS NOT NULL THEN tw.team_queries_count WHEN qw.query_hash IS NOT NULL THEN qw.team_queries_count ELSE 0 END AS team_queries_count,
       CASE WHEN tw.tp IS NOT NULL THEN tw.team_billed_gb WHEN qw.query_hash IS NOT NULL THEN qw.team_billed_gb ELSE 0.0 END AS team_billed_gb,
       CASE WHEN tw.tp IS NOT NULL THEN tw.attribution_source WHEN qw.query_hash IS NOT NULL THEN qw.attribution_source ELSE 'UNATTRIBUTED' END AS attribution_source
FROM pending p
LEFT JOIN tw ON tw.tp = p.target_project AND tw.td = p.target_dataset AND tw.tt = p.target_table
LEFT JOIN qw ON p.target_dataset = 'queries' AND qw.query_hash = p.target_table
