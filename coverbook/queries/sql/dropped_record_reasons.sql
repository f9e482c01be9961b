-- uses: book
WITH versions AS (
    SELECT 'policies' AS feed, policy_id AS record_id,
           CASE WHEN customer_id IS NULL THEN 'null parent'
                WHEN NOT EXISTS (FROM customers WHERE customer_id = h.customer_id)
                    THEN 'missing parent' END AS reason,
           row_number() OVER (
               PARTITION BY policy_id
               ORDER BY loaded_at DESC, customer_id DESC, policy_type DESC, effective_date DESC,
                        expiration_date DESC, premium DESC) AS age
    FROM policy_history AS h
    UNION ALL
    SELECT 'claims' AS feed, claim_id AS record_id,
           CASE WHEN policy_id IS NULL THEN 'null parent'
                WHEN NOT EXISTS (FROM policies WHERE policy_id = h.policy_id)
                    THEN 'missing parent'
                WHEN claim_amount IS NULL THEN 'null amount'
                WHEN claim_amount <= 0 THEN 'non-positive amount' END AS reason,
           row_number() OVER (
               PARTITION BY claim_id
               ORDER BY loaded_at DESC, policy_id DESC, claim_date DESC, claim_amount DESC,
                        claim_status DESC) AS age
    FROM claim_history AS h
    UNION ALL
    SELECT 'payments' AS feed, payment_id AS record_id,
           CASE WHEN policy_id IS NULL THEN 'null parent'
                WHEN NOT EXISTS (FROM policies WHERE policy_id = h.policy_id)
                    THEN 'missing parent'
                WHEN payment_amount IS NULL THEN 'null amount'
                WHEN payment_amount <= 0 THEN 'non-positive amount' END AS reason,
           row_number() OVER (
               PARTITION BY payment_id
               ORDER BY loaded_at DESC, policy_id DESC, payment_date DESC, payment_amount DESC) AS age
    FROM payment_history AS h
    UNION ALL
    SELECT 'endorsements' AS feed, endorsement_id AS record_id,
           CASE WHEN policy_id IS NULL THEN 'null parent'
                WHEN NOT EXISTS (FROM policies WHERE policy_id = h.policy_id)
                    THEN 'missing parent' END AS reason,
           row_number() OVER (
               PARTITION BY endorsement_id
               ORDER BY loaded_at DESC, policy_id DESC, endorsement_type DESC,
                        endorsement_date DESC, endorsement_amount DESC) AS age
    FROM endorsement_history AS h
)
SELECT feed, record_id, reason,
       if(bool_or(reason IS NULL) OVER (PARTITION BY feed, record_id), 'stale', 'dropped')
           AS outcome
FROM versions
QUALIFY age = 1 AND reason IS NOT NULL
