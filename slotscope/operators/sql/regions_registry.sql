WITH d AS (SELECT *, CASE WHEN regexp_matches(regexp_replace(lower(region), '^region-', ''), '^[a-z][a-z0-9-]{1,39}$')
                          THEN regexp_replace(lower(region), '^region-', '') END AS r FROM dataset_state_daily),
b AS (SELECT min(snapshot_date) AS f, max(snapshot_date) AS l FROM dataset_state_daily),
per AS (SELECT r, min(snapshot_date) AS fd, max(snapshot_date) AS ld FROM d WHERE r IS NOT NULL GROUP BY r),
last AS (SELECT r, count(DISTINCT (project_id, dataset_id)) AS dc, count(DISTINCT project_id) AS pc FROM d
         WHERE r IS NOT NULL AND snapshot_date = (SELECT l FROM b) GROUP BY r)
SELECT per.r AS region, CAST(fd AS TIMESTAMP) AS first_seen_at, CAST(ld AS TIMESTAMP) AS last_seen_at,
       coalesce(dc, 0) AS dataset_count, coalesce(pc, 0) AS project_count, dc IS NOT NULL AS included, fd > (SELECT f FROM b) AS is_new_alert
FROM per LEFT JOIN last USING (r)
