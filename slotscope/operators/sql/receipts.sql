SELECT change_set_id, rule_ids, CAST(gross_monthly_savings_usd AS DOUBLE) AS predicted_usd,
       TRY_CAST(json_extract_string(verification_result_json, '$.realized_monthly_usd') AS DOUBLE) AS realized_usd,
       realized_over_predicted, state, applied_at
FROM change_sets WHERE state IN ('VERIFYING', 'VERIFIED', 'REGRESSED', 'ROLLING_BACK', 'ROLLED_BACK')
