WITH f AS (SELECT json_extract_string(evidence_json, '$.savings_math.pool_key') AS pool_key,
                  TRY_CAST(json_extract_string(evidence_json, '$.savings_math.pool_spend_usd') AS DOUBLE) AS spend,
                  greatest(coalesce(CAST(gross_monthly_savings_usd AS DOUBLE), 0), 0) AS claim
           FROM change_sets WHERE state = 'PENDING_REVIEW'),
p AS (SELECT pool_key, count(*) AS cards, max(spend) AS spend FROM f WHERE pool_key IS NOT NULL GROUP BY pool_key),
j AS (SELECT p.pool_key, p.cards, p.spend, f.claim FROM p JOIN f USING (pool_key))
SELECT pool_key, cards, spend,
       CASE WHEN spend > 0 THEN round(spend * (1 - product(1 - least(claim / spend, 1))), 2) ELSE round(sum(claim), 2) END AS combined,
       CASE WHEN spend > 0 THEN 'COMPOUNDED' ELSE 'SUMMED' END AS method
FROM j GROUP BY pool_key, cards, spend
