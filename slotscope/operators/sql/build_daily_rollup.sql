WITH {costed_jobs}
SELECT CAST(creation_time AS DATE) AS day, project_id, billing_mode, count(*) AS jobs, sum(total_bytes_billed) AS bytes_billed,
       sum(total_slot_ms) AS slot_ms, sum(est_cost_usd) AS est_cost_usd
FROM costed GROUP BY ALL
