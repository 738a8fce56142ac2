SELECT region, date_trunc('hour', period_start) AS hour_ts, project_id, coalesce(reservation_id, '(on-demand)') AS reservation_id,
       sum(period_slot_ms) AS total_slot_ms, count(DISTINCT job_id) AS jobs
FROM (SELECT DISTINCT * FROM jobs_timeline) GROUP BY ALL
