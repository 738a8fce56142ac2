WITH {costed_jobs},
w AS (SELECT job_id, est_cost_usd, coalesce(destination_table.project_id, project_id) AS tp,
             destination_table.dataset_id AS td, destination_table.table_id AS tt
      FROM costed WHERE creation_time >= {as_of} - INTERVAL 30 DAY AND creation_time < {as_of}
        AND statement_type IN ('INSERT', 'MERGE', 'CREATE_TABLE_AS_SELECT') AND destination_table.table_id IS NOT NULL),
r AS (SELECT DISTINCT job_id AS r_job, t.project_id AS rp, t.dataset_id AS rd, t.table_id AS rt
      FROM (SELECT job_id, unnest(referenced_tables) AS t FROM jobs_events
            WHERE creation_time >= {as_of} - INTERVAL 30 DAY AND creation_time < {as_of}) WHERE t IS NOT NULL),
c AS (SELECT * FROM w WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.rp = w.tp AND r.rd = w.td AND r.rt = w.tt AND r.r_job <> w.job_id))
SELECT tp AS target_project, td AS target_dataset, tt AS target_table, count(*) AS write_jobs,
       sum(coalesce(est_cost_usd, 0)) AS gross_monthly_savings_usd, 0.85 AS confidence_hint
FROM c GROUP BY ALL HAVING count(*) >= 5
