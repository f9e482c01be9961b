SELECT 'customers' AS feed, loaded_at, customer_id AS record_id, count(*) AS copies,
       count(DISTINCT (
           customer_name, state, industry
       )) AS variants
FROM customer_snapshots WHERE customer_id IS NOT NULL GROUP BY ALL HAVING copies > 1
UNION ALL
SELECT 'policies' AS feed, loaded_at, policy_id AS record_id, count(*) AS copies,
       count(DISTINCT (
           customer_id, policy_type, effective_date, expiration_date, premium
       )) AS variants
FROM policy_snapshots WHERE policy_id IS NOT NULL GROUP BY ALL HAVING copies > 1
UNION ALL
SELECT 'claims' AS feed, loaded_at, claim_id AS record_id, count(*) AS copies,
       count(DISTINCT (
           policy_id, claim_date, claim_amount,
           upper(regexp_replace(claim_status, '^ +| +$', '', 'g'))
       )) AS variants
FROM claim_snapshots WHERE claim_id IS NOT NULL GROUP BY ALL HAVING copies > 1
UNION ALL
SELECT 'payments' AS feed, loaded_at, payment_id AS record_id, count(*) AS copies,
       count(DISTINCT (
           policy_id, payment_date, payment_amount
       )) AS variants
FROM payment_snapshots WHERE payment_id IS NOT NULL GROUP BY ALL HAVING copies > 1
