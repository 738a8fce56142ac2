WITH {costed_jobs}
SELECT admin_project, region, reservation_name, edition, baseline_slots, autoscale_max_slots, slot_hour_usd FROM rates
