SELECT recommendation_id,
       arg_max_null(state, (collected_at, last_updated_time, raw_json)) AS state,
       min(collected_at) AS first_seen_at, max(collected_at) AS last_seen_at,
       arg_max_null(last_updated_time, (collected_at, last_updated_time, raw_json)) AS last_updated_time,
       arg_min_null(project_id, (collected_at, raw_json)) AS project_id,
       arg_max_null(additional_details_json, (collected_at, last_updated_time, raw_json)) AS additional_details_json
FROM recommender_recommendations GROUP BY recommendation_id
