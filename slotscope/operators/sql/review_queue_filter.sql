WITH p AS (SELECT change_set_id, CAST(net_monthly_value_usd AS DOUBLE) AS net, CAST(confidence AS DOUBLE) AS conf FROM change_sets
           WHERE state = 'PENDING_REVIEW' AND (expires_at IS NULL OR expires_at > {as_of}) AND (snooze_until IS NULL OR snooze_until < {as_of}))
SELECT CAST(row_number() OVER (ORDER BY net DESC NULLS LAST, change_set_id) AS INTEGER) AS rank, change_set_id,
       net AS net_monthly_value_usd, conf AS confidence FROM p
