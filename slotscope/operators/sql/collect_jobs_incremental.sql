WITH {costed_jobs}
SELECT region, project_id, job_id, state, creation_time, end_time,
       date_diff('millisecond', start_time, end_time) AS duration_ms,
       total_bytes_billed, total_slot_ms, substring(query_preview, 1, 1024) AS query_preview, collected_at
FROM jobs_latest WHERE creation_time >= {as_of} - INTERVAL 180 DAY AND creation_time < {as_of}
