WITH h AS (SELECT region, date_trunc('hour', period_start) AS hour_ts, project_id, coalesce(reservation_id, '(on-demand)') AS reservation_id,
                  sum(period_slot_ms) AS ms FROM (SELECT DISTINCT * FROM jobs_timeline) GROUP BY ALL),
busy AS (SELECT CASE WHEN reservation_id = '(on-demand)' THEN 'on-demand:' || project_id || ':' || region ELSE lower(reservation_id) END AS pool,
                hour_ts, sum(ms) / 3600000.0 AS slots
         FROM h WHERE hour_ts >= {as_of} - INTERVAL 30 DAY AND hour_ts < {as_of} GROUP BY ALL),
win AS (SELECT pool, greatest(date_trunc('hour', {as_of} - INTERVAL 30 DAY), least(min(hour_ts), date_trunc('hour', {as_of} - INTERVAL 30 DAY))) AS ws
        FROM busy GROUP BY pool),
grid AS (SELECT pool, unnest(generate_series(ws, date_trunc('hour', {as_of}), INTERVAL 1 HOUR)) AS hour_ts FROM win),
g AS (SELECT grid.pool, coalesce(b.slots, 0.0) AS slots FROM grid LEFT JOIN busy b USING (pool, hour_ts)),
ga AS (SELECT pool, list_sort(list(slots)) AS v, count(*) AS total FROM g GROUP BY pool),
ba AS (SELECT pool, list_sort(list(slots)) AS v, count(*) AS n, max(slots) AS peak, sum(slots) AS s, sum(ceil(slots / 50) * 50) AS steps
       FROM busy GROUP BY pool)
SELECT ba.pool, ga.v[(ga.total * 50 + 99) // 100] AS p50_all, ga.v[(ga.total * 95 + 99) // 100] AS p95_all,
       ba.v[(ba.n * 50 + 99) // 100] AS p50_busy, ba.v[(ba.n * 99 + 99) // 100] AS p99_busy, ba.peak,
       ba.n * 60 AS busy_minutes, ga.total * 60 AS total_minutes,
       ba.s * (43200.0 / greatest(ga.total * 60, 30 * 1440)) AS slot_hours,
       ba.steps * (43200.0 / greatest(ga.total * 60, 30 * 1440)) AS autoscale_slot_hours
FROM ba JOIN ga USING (pool)
