SELECT change_set_id, 'STATE' AS kind, CAST(i AS INTEGER) AS position, state_history[i].state AS state,
       state_history[i].at AS at, state_history[i].actor AS actor, state_history[i].note AS note
FROM (SELECT change_set_id, state_history, unnest(range(1, len(state_history) + 1)) AS i FROM change_sets WHERE len(state_history) > 0)
UNION ALL
SELECT change_set_id, 'APPROVAL', CAST(i AS INTEGER), NULL, approvals[i].at, approvals[i].principal, approvals[i].role
FROM (SELECT change_set_id, approvals, unnest(range(1, len(approvals) + 1)) AS i FROM change_sets WHERE len(approvals) > 0)
