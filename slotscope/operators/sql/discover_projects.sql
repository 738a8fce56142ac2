WITH w AS (SELECT * FROM jobs_events WHERE creation_time >= {as_of} - INTERVAL 180 DAY AND creation_time < {as_of}),
a AS (SELECT region, project_id FROM w
      UNION ALL SELECT region, t.project_id FROM (SELECT region, unnest(referenced_tables) AS t FROM w))
SELECT DISTINCT region, project_id FROM a WHERE project_id IS NOT NULL AND project_id <> ''
