WITH {costed_jobs},
cc AS (SELECT lower(coalesce(json_extract_string(raw_json, '$.project_id'), project_id)) AS admin_project,
              coalesce(upper(json_extract_string(raw_json, '$.edition')), 'ENTERPRISE') AS edition,
              upper(json_extract_string(raw_json, '$.state')) AS st,
              TRY_CAST(json_extract_string(raw_json, '$.slot_count') AS BIGINT) AS slot_count
       FROM object_state_raw_daily WHERE kind = 'CAPACITY_COMMITMENT'
         AND snapshot_date = (SELECT max(snapshot_date) FROM object_state_raw_daily WHERE kind = 'CAPACITY_COMMITMENT')),
admins AS (SELECT DISTINCT admin_project FROM cc),
commits AS (SELECT admin_project, edition, sum(slot_count) AS commit_slots FROM cc WHERE st = 'ACTIVE' GROUP BY ALL),
tot AS (SELECT admin_project, edition, sum(baseline_slots) AS eb FROM rates GROUP BY ALL)
SELECT r.admin_project, r.region, r.reservation_name, r.baseline_slots,
       CAST(CASE WHEN a.admin_project IS NULL THEN r.baseline_slots
                 WHEN r.edition = 'STANDARD' THEN 0
                 WHEN coalesce(t.eb, 0) <= 0 THEN 0
                 ELSE least(r.baseline_slots, round_even(coalesce(c.commit_slots, 0) * r.baseline_slots / t.eb, 0)) END AS BIGINT) AS covered_slots,
       CASE WHEN a.admin_project IS NULL THEN 'UNKNOWN' ELSE 'COMMITMENT' END AS source
FROM rates r LEFT JOIN tot t USING (admin_project, edition) LEFT JOIN commits c USING (admin_project, edition)
LEFT JOIN admins a USING (admin_project)
