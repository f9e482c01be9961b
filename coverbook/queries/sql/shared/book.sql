-- The book: each id's latest valid version. DuckDB puts nulls last, so DESC makes them lowest.
customers AS (
    SELECT * EXCLUDE (record_source) FROM customer_history
    QUALIFY row_number() OVER (
        PARTITION BY customer_id
        ORDER BY loaded_at DESC, customer_name DESC, state DESC, industry DESC) = 1
),
policies AS (
    SELECT * EXCLUDE (record_source) FROM policy_history
    WHERE customer_id IN (SELECT customer_id FROM customers)
    QUALIFY row_number() OVER (
        PARTITION BY policy_id
        ORDER BY loaded_at DESC, customer_id DESC, policy_type DESC, effective_date DESC,
                 expiration_date DESC, premium DESC) = 1
),
claims AS (
    SELECT * EXCLUDE (record_source) FROM claim_history
    WHERE claim_amount > 0 AND policy_id IN (SELECT policy_id FROM policies)
    QUALIFY row_number() OVER (
        PARTITION BY claim_id
        ORDER BY loaded_at DESC, policy_id DESC, claim_date DESC, claim_amount DESC,
                 claim_status DESC) = 1
),
payments AS (
    SELECT * EXCLUDE (record_source) FROM payment_history
    WHERE payment_amount > 0 AND policy_id IN (SELECT policy_id FROM policies)
    QUALIFY row_number() OVER (
        PARTITION BY payment_id
        ORDER BY loaded_at DESC, policy_id DESC, payment_date DESC, payment_amount DESC) = 1
),
endorsements AS (
    SELECT * EXCLUDE (record_source) FROM endorsement_history
    WHERE policy_id IN (SELECT policy_id FROM policies)
    QUALIFY row_number() OVER (
        PARTITION BY endorsement_id
        ORDER BY loaded_at DESC, policy_id DESC, endorsement_type DESC, endorsement_date DESC,
                 endorsement_amount DESC) = 1
),
-- Each policy with its customer's labels.
cover AS (
    SELECT policies.*, customer_name, state, industry
    FROM policies JOIN customers USING (customer_id)
)
