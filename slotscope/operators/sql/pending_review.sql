SELECT change_set_id, rule_ids, apply_class, target_project, target_dataset, target_table, net_monthly_value_usd, expires_at
FROM change_sets
WHERE state = 'PENDING_REVIEW' AND (expires_at IS NULL OR expires_at > {as_of})
  AND (snooze_until IS NULL OR snooze_until < {as_of})
