SELECT change_set_id, state, score, execution_route FROM change_sets WHERE state IN ('APPROVED', 'SCHEDULED')
