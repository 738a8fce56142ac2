SELECT change_set_id, 'REJECTED' AS state, coalesce(rejection_reason, 'OTHER') AS rejection_reason,
       CAST({as_of} AS TIMESTAMP) + to_days(CASE coalesce(rejection_reason, 'OTHER') WHEN 'BREAKS_PIPELINE' THEN 90
            WHEN 'TABLE_DEPRECATED' THEN 365 WHEN 'SAVINGS_NOT_CREDIBLE' THEN 60 WHEN 'WRONG_OWNER' THEN 14 WHEN 'TIMING' THEN 30
            WHEN 'OTHER' THEN 60 WHEN 'REGRESSION_PERFORMANCE' THEN 90 WHEN 'REGRESSION_COST' THEN 90 WHEN 'PIPELINE_BREAK' THEN 90
            WHEN 'DATA_MISMATCH' THEN 90 WHEN 'MANUAL_REVERT' THEN 90 ELSE 60 END) AS snooze_until,
       CAST(coalesce(len(state_history), 0) + 1 AS INTEGER) AS history_entries
FROM change_sets WHERE state = 'PENDING_REVIEW'
