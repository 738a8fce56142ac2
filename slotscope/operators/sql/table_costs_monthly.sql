WITH rw AS ({query:table_read_write})
SELECT project_id, dataset_id, table_id,
       coalesce(est_od_usd_reads, 0) / 3 AS od_monthly_usd, coalesce(est_resv_usd_reads, 0) / 3 AS resv_monthly_usd,
       coalesce(est_od_usd_reads, 0) / 3 + coalesce(est_resv_usd_reads, 0) / 3 AS table_spend_usd,
       coalesce(bytes_billed_reads_attr, 0) / 3 AS bytes_monthly
FROM rw WHERE scan_jobs IS NOT NULL
