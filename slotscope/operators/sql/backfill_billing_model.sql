WITH last AS (SELECT max(snapshot_date) AS d FROM dataset_state_daily),
cur AS (SELECT project_id, dataset_id, max(storage_billing_model) AS own FROM dataset_state_daily
        WHERE snapshot_date = (SELECT d FROM last) GROUP BY ALL),
prev AS (SELECT project_id, dataset_id, arg_max(m, snapshot_date) AS m FROM (
           SELECT project_id, dataset_id, snapshot_date, max(storage_billing_model) AS m FROM dataset_state_daily
           WHERE snapshot_date < (SELECT d FROM last) AND storage_billing_model IS NOT NULL GROUP BY ALL) GROUP BY ALL)
SELECT cur.project_id, cur.dataset_id, coalesce(own, prev.m) AS billing_model, own IS NULL AND prev.m IS NOT NULL AS filled
FROM cur LEFT JOIN prev USING (project_id, dataset_id)
