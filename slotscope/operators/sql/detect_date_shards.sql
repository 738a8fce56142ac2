WITH t AS (SELECT DISTINCT * FROM table_state_daily WHERE snapshot_date = (SELECT max(snapshot_date) FROM table_state_daily)),
s AS (
  SELECT project_id, dataset_id, regexp_extract(table_id, '^(.*_)([0-9]{8})$', 1) AS family_prefix,
         regexp_extract(table_id, '^(.*_)([0-9]{8})$', 2) AS suffix, table_id,
         sum(coalesce(total_logical_bytes, 0)) AS b
  FROM t WHERE regexp_matches(table_id, '^(.*_)([0-9]{8})$') GROUP BY ALL
)
SELECT project_id AS target_project, dataset_id AS target_dataset, family_prefix, count(*) AS shards,
       min(suffix) AS first_suffix, max(suffix) AS last_suffix, CAST(sum(b) AS BIGINT) AS total_logical_bytes,
       0.6 AS confidence_hint
FROM s GROUP BY ALL HAVING count(*) >= 30
