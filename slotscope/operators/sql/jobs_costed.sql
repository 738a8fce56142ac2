WITH {costed_jobs}
SELECT region, project_id, job_id, user_email, creation_time, query_hash, billing_mode, slot_rate_usd,
       slot_rate_source, est_on_demand_usd, est_reservation_usd, est_cost_usd
FROM costed
