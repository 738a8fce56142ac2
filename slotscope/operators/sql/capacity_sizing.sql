WITH prof AS ({query:slot_profile_minutes})
SELECT pool,
       CASE WHEN busy_minutes > 0 THEN CAST(floor(p50_all / 50) * 50 AS BIGINT) ELSE 100 END AS baseline,
       CASE WHEN busy_minutes > 0 THEN CAST(greatest(least(greatest(ceil(p99_busy / 50) * 50, 50), greatest(ceil(2 * peak / 50) * 50, 50)),
                                                floor(p50_all / 50) * 50 + 50) AS BIGINT) ELSE 300 END AS max_slots,
       CASE WHEN busy_minutes > 0 THEN 'JOBS_TIMELINE_30D' ELSE 'DEFAULT_NO_TELEMETRY' END AS source
FROM prof
