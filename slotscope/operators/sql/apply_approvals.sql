WITH a AS (
  SELECT change_set_id, apply_class, risk_notes,
         (SELECT count(DISTINCT lower(trim(x.principal))) FROM (SELECT unnest(coalesce(approvals, [])) AS x) WHERE x.principal IS NOT NULL) AS distinct_approvers
  FROM change_sets WHERE state = 'PENDING_REVIEW'
)
SELECT change_set_id, distinct_approvers,
       CAST(CASE WHEN apply_class = 3 OR coalesce(list_contains(risk_notes, 'REQUIRES_TWO_PERSON_APPROVAL'), false) THEN 2 ELSE 1 END AS INTEGER) AS required,
       distinct_approvers >= CASE WHEN apply_class = 3 OR coalesce(list_contains(risk_notes, 'REQUIRES_TWO_PERSON_APPROVAL'), false) THEN 2 ELSE 1 END AS approved
FROM a
