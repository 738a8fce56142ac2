WITH f AS (SELECT change_set_id, rule_ids[1] AS rule_id, target_project, target_dataset, target_table,
                  CAST(gross_monthly_savings_usd AS DOUBLE) AS g,
                  TRY_CAST(json_extract_string(evidence_json, '$.savings_math.pool_spend_usd') AS DOUBLE) AS s
           FROM change_sets WHERE state = 'PENDING_REVIEW' AND rule_ids[1] IN ('C3-01', 'C1-01')),
firsts AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY target_project, target_dataset, target_table, rule_id
                                                       ORDER BY change_set_id) AS rn FROM f) WHERE rn = 1),
both_ AS (SELECT target_project, target_dataset, target_table, max(s) FILTER (WHERE s > 0) AS spend,
                 list(greatest(coalesce(g, 0), 0)) AS claims
          FROM firsts GROUP BY ALL HAVING count(*) = 2)
SELECT target_project, target_dataset, target_table, ['C3-01', 'C1-01'] AS rule_ids, 3 AS apply_class, spend,
       CASE WHEN spend > 0 THEN round(spend * (1 - list_product([1 - least(c / spend, 1) FOR c IN claims])), 2)
            ELSE round(list_sum(claims), 2) END AS gross_monthly_savings_usd,
       CASE WHEN spend > 0 THEN 'COMPOUNDED' ELSE 'SUMMED' END AS method
FROM both_
