WITH a AS (SELECT change_set_id, state, list_sort(list_distinct(list_filter(
               [lower(trim(x.principal)) FOR x IN coalesce(approvals, [])], lambda p: p IS NOT NULL))) AS unlisted,
           len(list_filter([upper(r) FOR r IN coalesce(rule_ids, [])], lambda r: r IN ('W-01', 'W-03', 'C1-07', 'C1-05', 'W-02', 'C1-06'))) > 0
           OR coalesce(target_dataset IN ('PROJECT_WIDE_BILLING', 'RESERVATION_CAPACITY', 'HUMAN_ADHOC_GOVERNANCE'), false)
           OR (coalesce(target_dataset, '') = '' AND coalesce(target_table, '') = '' AND coalesce(target_project, '') <> '')
           OR coalesce(upper(json_extract_string(proposed_change_json, '$.action')) IN ('CAPACITY_PRICING_MIGRATION',
              'RESIZE_RESERVATION', 'SET_STORAGE_BILLING_MODEL', 'APPLY_HUMAN_COST_GUARDRAIL', 'ENABLE_ADAPTIVE_OPTIMIZATION'), false) AS finops
           FROM change_sets)
SELECT change_set_id, CASE WHEN finops THEN 'FINOPS' ELSE 'ENGINEERING' END AS scope, unlisted AS unlisted_approvers,
       CASE WHEN len(unlisted) > 0 AND state IN ('APPROVED', 'SCHEDULED') THEN 'UNLISTED_APPROVER' END AS block_reason
FROM a
