SELECT change_set_id,
       CASE WHEN state = 'PENDING_REVIEW' AND expires_at <= {as_of} THEN 'EXPIRED' ELSE state END AS state,
       CAST(coalesce(len(state_history), 0) + CASE WHEN state = 'PENDING_REVIEW' AND expires_at <= {as_of} THEN 1 ELSE 0 END AS INTEGER) AS history_entries
FROM change_sets
