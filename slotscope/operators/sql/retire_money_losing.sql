SELECT change_set_id, CAST(net_monthly_value_usd AS DOUBLE) AS net_monthly_value_usd
FROM change_sets
WHERE state = 'PENDING_REVIEW' AND coalesce(len(approvals), 0) = 0 AND CAST(net_monthly_value_usd AS DOUBLE) < 0
  AND coalesce(json_extract_string(proposed_change_json, '$.no_op') = 'true', false) = false
  AND coalesce(json_extract_string(evidence_json, '$.diagnosis_kind') = 'PROPERLY_SIZED', false) = false
