WITH ids AS (SELECT DISTINCT lower(regexp_extract(reservation_id, '^(.*):([^.:]*)\.', 1)) AS admin_project,
                    lower(regexp_extract(reservation_id, '^(.*):([^.:]*)\.', 2)) AS region
             FROM jobs_events WHERE reservation_id IS NOT NULL AND regexp_matches(reservation_id, '^(.*):([^.:]*)\.')),
known AS (SELECT DISTINCT lower(project_id) AS admin_project, lower(region) AS region FROM object_state_raw_daily
          WHERE kind = 'RESERVATION' AND snapshot_date = (SELECT max(snapshot_date) FROM object_state_raw_daily WHERE kind = 'RESERVATION'))
SELECT * FROM ids EXCEPT SELECT * FROM known
