WITH p AS ({query:pending_review}),
c AS (SELECT c.*, p.change_set_id IS NOT NULL AS pending FROM change_sets c LEFT JOIN p USING (change_set_id)),
b AS (SELECT change_set_id, state, state_history,
             CASE WHEN pending THEN 'pending' WHEN state = 'FAILED' THEN 'failed' WHEN state = 'REGRESSED' THEN 'regressed'
                  WHEN state = 'ROLLED_BACK' THEN 'rolled_back' WHEN state = 'PR_HANDED_OFF' THEN 'handed_off' END AS bucket FROM c),
n AS (SELECT change_set_id, arg_max(e.note, (e.at, i)) AS last_note FROM (
        SELECT change_set_id, state, unnest(state_history) AS e, unnest(range(1, len(state_history) + 1)) AS i FROM b)
      WHERE e.state = state GROUP BY change_set_id)
SELECT b.change_set_id, bucket, n.last_note FROM b LEFT JOIN n USING (change_set_id) WHERE bucket IS NOT NULL
