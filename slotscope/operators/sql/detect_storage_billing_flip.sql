WITH gap AS ({query:storage_billing_gap}),
m AS (SELECT project_id, dataset_id, max(storage_billing_model) AS storage_billing_model FROM dataset_state_daily
      WHERE snapshot_date = (SELECT max(snapshot_date) FROM dataset_state_daily) GROUP BY ALL)
SELECT gap.project_id AS target_project, gap.dataset_id AS target_dataset,
       coalesce(m.storage_billing_model, 'UNKNOWN') AS current_model, monthly_saving_usd AS gross_monthly_savings_usd,
       0.85 AS confidence_hint
FROM gap LEFT JOIN m USING (project_id, dataset_id)
WHERE monthly_saving_usd > 25 AND coalesce(upper(m.storage_billing_model), '') <> 'PHYSICAL'
