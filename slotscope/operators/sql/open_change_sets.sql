SELECT change_set_id, rule_ids, apply_class, state, target_project, target_dataset, target_table,
       CAST(coalesce(len(approvals), 0) AS INTEGER) AS n_approvals
FROM change_sets
WHERE state IN ('PENDING_REVIEW', 'APPROVED', 'SCHEDULED', 'PR_HANDED_OFF', 'APPLYING', 'APPLIED', 'VERIFYING')
   OR (state IN ('REJECTED', 'ROLLED_BACK') AND snooze_until > {as_of})
   OR (state = 'VERIFIED' AND applied_at > {as_of} - INTERVAL 30 DAY)
