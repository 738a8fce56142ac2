WITH t AS (SELECT DISTINCT * FROM jobs_timeline),
r AS (SELECT * FROM t WHERE job_type = 'QUERY' AND (statement_type IS NULL OR statement_type <> 'SCRIPT')
        AND job_creation_time >= {as_of} - INTERVAL 31 DAY AND period_start >= {as_of} - INTERVAL 30 DAY AND period_start < {as_of}),
busy AS (SELECT coalesce(lower(reservation_id), 'on-demand:' || project_id || ':' || region) AS pool,
                date_trunc('minute', period_start) AS minute, sum(period_slot_ms) / 60000.0 AS slots FROM r GROUP BY ALL),
win AS (SELECT pool, greatest(date_trunc('hour', {as_of} - INTERVAL 30 DAY),
                              least(date_trunc('hour', min(minute)), date_trunc('hour', {as_of} - INTERVAL 30 DAY))) AS ws
        FROM busy GROUP BY pool),
w2 AS (SELECT pool, ws, CAST(date_diff('hour', ws, date_trunc('hour', {as_of})) AS BIGINT) AS h FROM win),
w3 AS (SELECT *, CAST(greatest(ceil(greatest(h, 24) / 60), 1) AS BIGINT) AS step FROM w2),
grid AS (SELECT pool, ws, step, unnest(range(0, h // step + 1)) AS idx FROM w3),
b AS (SELECT busy.pool, CAST(floor(date_diff('minute', w3.ws, minute) / (w3.step * 60)) AS BIGINT) AS idx, slots, w3.h // w3.step AS maxidx
      FROM busy JOIN w3 USING (pool) WHERE minute >= w3.ws),
agg AS (SELECT pool, idx, round(max(slots), 1) AS demand, round(list_sort(list(slots))[(count(*) * 50 + 99) // 100], 1) AS med_busy,
               count(*) AS busy_mins FROM b WHERE idx <= maxidx GROUP BY ALL)
SELECT grid.pool, grid.ws + to_hours(grid.idx * grid.step) AS t, coalesce(demand, 0.0) AS demand, coalesce(med_busy, 0.0) AS med_busy,
       coalesce(busy_mins, 0) AS busy_mins
FROM grid LEFT JOIN agg USING (pool, idx)
