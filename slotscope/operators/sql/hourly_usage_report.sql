WITH {costed_jobs},
h AS (SELECT date_trunc('hour', period_start) AS hour_ts, project_id, coalesce(reservation_id, '(on-demand)') AS reservation_id,
             sum(period_slot_ms) AS ms FROM (SELECT DISTINCT * FROM jobs_timeline) GROUP BY ALL)
SELECT hour_ts, project_id, reservation_id, strftime(hour_ts, '%Y-%m-%d %H:00') AS hour_label, ms / 3600000.0 AS avg_slots,
       ms / 3600000.0 * c.slot_hour_usd_enterprise AS usd
FROM h, cfg c
