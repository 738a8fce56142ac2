WITH t AS (SELECT DISTINCT * FROM jobs_timeline),
r AS (SELECT * FROM t WHERE job_type = 'QUERY' AND (statement_type IS NULL OR statement_type <> 'SCRIPT')
        AND job_creation_time >= {as_of} - INTERVAL 31 DAY
        AND period_start >= {as_of} - INTERVAL 30 DAY AND period_start < {as_of}),
busy AS (SELECT coalesce(lower(reservation_id), 'on-demand:' || project_id || ':' || region) AS pool,
                date_trunc('minute', period_start) AS minute, sum(period_slot_ms) / 60000.0 AS slots
         FROM r GROUP BY ALL),
win AS (SELECT pool, greatest(date_trunc('minute', {as_of} - INTERVAL 30 DAY),
                              least(min(minute), date_trunc('minute', {as_of} - INTERVAL 30 DAY))) AS ws
        FROM busy GROUP BY pool),
grid AS (SELECT pool, unnest(generate_series(ws, date_trunc('minute', {as_of}), INTERVAL 1 MINUTE)) AS minute FROM win),
g AS (SELECT grid.pool, coalesce(b.slots, 0.0) AS slots FROM grid LEFT JOIN busy b USING (pool, minute)),
ga AS (SELECT pool, list_sort(list(slots)) AS v, count(*) AS total FROM g GROUP BY pool),
ba AS (SELECT pool, list_sort(list(slots)) AS v, count(*) AS busy_n, max(slots) AS peak, sum(slots) AS s,
              sum(ceil(slots / 50) * 50) AS steps FROM busy GROUP BY pool)
SELECT ba.pool,
       ga.v[(ga.total * 50 + 99) // 100] AS p50_all, ga.v[(ga.total * 95 + 99) // 100] AS p95_all,
       ba.v[(ba.busy_n * 50 + 99) // 100] AS p50_busy, ba.v[(ba.busy_n * 99 + 99) // 100] AS p99_busy,
       ba.peak, ba.busy_n AS busy_minutes, ga.total AS total_minutes,
       ba.s / 60 * (43200.0 / greatest(ga.total, 30 * 1440)) AS slot_hours,
       ba.steps / 60 * (43200.0 / greatest(ga.total, 30 * 1440)) AS autoscale_slot_hours
FROM ba JOIN ga USING (pool)
