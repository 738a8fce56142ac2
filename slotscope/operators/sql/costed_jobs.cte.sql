-- Shared CTEs: one config row, priced reservations of the latest snapshot,
-- the latest version of every job, and costed query jobs.
cfg AS (
  SELECT
    coalesce(max(CASE WHEN key = 'on_demand_usd_per_tib' THEN CAST(value AS DOUBLE) END), 6.25) AS on_demand_usd_per_tib,
    coalesce(max(CASE WHEN key = 'storage_logical_active_usd_per_gib' THEN CAST(value AS DOUBLE) END), 0.02) AS storage_logical_active_usd_per_gib,
    coalesce(max(CASE WHEN key = 'storage_logical_lt_usd_per_gib' THEN CAST(value AS DOUBLE) END), 0.01) AS storage_logical_lt_usd_per_gib,
    coalesce(max(CASE WHEN key = 'storage_physical_active_usd_per_gib' THEN CAST(value AS DOUBLE) END), 0.04) AS storage_physical_active_usd_per_gib,
    coalesce(max(CASE WHEN key = 'storage_physical_lt_usd_per_gib' THEN CAST(value AS DOUBLE) END), 0.02) AS storage_physical_lt_usd_per_gib,
    coalesce(max(CASE WHEN key = 'slot_hour_usd_standard' THEN CAST(value AS DOUBLE) END), 0.04) AS slot_hour_usd_standard,
    coalesce(max(CASE WHEN key = 'slot_hour_usd_enterprise' THEN CAST(value AS DOUBLE) END), 0.06) AS slot_hour_usd_enterprise,
    coalesce(max(CASE WHEN key = 'slot_hour_usd_enterprise_plus' THEN CAST(value AS DOUBLE) END), 0.10) AS slot_hour_usd_enterprise_plus,
    coalesce(max(CASE WHEN key = 'slot_hour_usd_enterprise_1yr' THEN CAST(value AS DOUBLE) END), 0.048) AS slot_hour_usd_enterprise_1yr,
    coalesce(max(CASE WHEN key = 'partition_candidate_min_bytes' THEN CAST(value AS DOUBLE) END), 107374182400) AS partition_candidate_min_bytes,
    coalesce(max(CASE WHEN key = 'cluster_candidate_min_bytes' THEN CAST(value AS DOUBLE) END), 10737418240) AS cluster_candidate_min_bytes
  FROM collector_config
),
res AS (
  SELECT lower(coalesce(json_extract_string(raw_json, '$.project_id'), project_id)) AS admin_project,
         lower(region) AS region,
         lower(json_extract_string(raw_json, '$.reservation_name')) AS reservation_name,
         coalesce(upper(json_extract_string(raw_json, '$.edition')), 'ENTERPRISE') AS edition,
         TRY_CAST(json_extract_string(raw_json, '$.slot_capacity') AS BIGINT) AS baseline_slots,
         TRY_CAST(json_extract_string(raw_json, '$.autoscale.max_slots') AS BIGINT) AS autoscale_max_slots,
         region AS raw_region, raw_json
  FROM object_state_raw_daily
  WHERE kind = 'RESERVATION'
    AND snapshot_date = (SELECT max(snapshot_date) FROM object_state_raw_daily WHERE kind = 'RESERVATION')
    AND json_extract_string(raw_json, '$.reservation_name') IS NOT NULL
),
rates AS (
  SELECT r.admin_project, r.region, r.reservation_name, r.edition, r.baseline_slots, r.autoscale_max_slots,
         CASE r.edition WHEN 'STANDARD' THEN c.slot_hour_usd_standard
                        WHEN 'ENTERPRISE_PLUS' THEN c.slot_hour_usd_enterprise_plus
                        ELSE c.slot_hour_usd_enterprise END AS slot_hour_usd
  FROM (SELECT *, row_number() OVER (PARTITION BY admin_project, region, reservation_name
                                     ORDER BY raw_region, raw_json) AS rn FROM res) r, cfg c
  WHERE r.rn = 1
),
jobs_latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY region, project_id, job_id
                                 ORDER BY end_time IS NOT NULL DESC, end_time DESC, collected_at DESC,
                                          total_bytes_billed IS NOT NULL DESC, total_bytes_billed DESC,
                                          statement_type IS NOT NULL DESC, statement_type DESC,
                                          total_slot_ms DESC NULLS LAST, reservation_id DESC NULLS LAST,
                                          user_email DESC NULLS LAST, state DESC NULLS LAST, job_type DESC NULLS LAST,
                                          query_hash DESC NULLS LAST,
                                          cache_hit DESC NULLS LAST, duration_ms DESC NULLS LAST,
                                          start_time DESC NULLS LAST, total_bytes_processed DESC NULLS LAST,
                                          query_preview DESC NULLS LAST) AS rn
    FROM jobs_events) WHERE rn = 1
),
costed0 AS (
  SELECT j.*,
         CASE WHEN j.reservation_id IS NULL THEN 'ON_DEMAND' ELSE 'RESERVATION' END AS billing_mode,
         CASE WHEN j.reservation_id IS NULL THEN NULL ELSE coalesce(r.slot_hour_usd, c.slot_hour_usd_enterprise) END AS slot_rate_usd,
         CASE WHEN j.reservation_id IS NULL THEN NULL
              WHEN r.slot_hour_usd IS NOT NULL THEN 'RESERVATION_' || r.edition
              ELSE 'ASSUMED_ENTERPRISE_RATE' END AS slot_rate_source,
         j.total_bytes_billed / power(2, 40) * c.on_demand_usd_per_tib AS est_on_demand_usd,
         CASE WHEN j.reservation_id IS NULL THEN 0.0
              ELSE j.total_slot_ms / 3600000.0 * coalesce(r.slot_hour_usd, c.slot_hour_usd_enterprise) END AS est_reservation_usd
  FROM jobs_latest j CROSS JOIN cfg c
  LEFT JOIN rates r
    ON r.admin_project = lower(nullif(regexp_extract(j.reservation_id, '^(.+):[^:]+$', 1), ''))
   AND r.reservation_name = lower(nullif(regexp_extract(j.reservation_id, '\.([^.:]+)$', 1), ''))
   AND r.region = lower(coalesce(nullif(regexp_extract(j.reservation_id, ':([^.:]+)\.[^.:]+$', 1), ''), j.region))
  WHERE j.job_type = 'QUERY' AND j.statement_type IS NOT NULL AND j.statement_type <> 'SCRIPT'
),
costed AS (
  SELECT *, CASE WHEN billing_mode = 'ON_DEMAND' THEN est_on_demand_usd ELSE est_reservation_usd END AS est_cost_usd
  FROM costed0
)
