-- The book of the versions, parents' too, that were loaded before the cut-off.
old_customers AS (
    SELECT * EXCLUDE (record_source) FROM customer_history
    WHERE loaded_at < (FROM cutoff)
    QUALIFY row_number() OVER (
        PARTITION BY customer_id
        ORDER BY loaded_at DESC, customer_name DESC, state DESC, industry DESC) = 1
),
old_policies AS (
    SELECT * EXCLUDE (record_source) FROM policy_history
    WHERE loaded_at < (FROM cutoff)
      AND customer_id IN (SELECT customer_id FROM old_customers)
    QUALIFY row_number() OVER (
        PARTITION BY policy_id
        ORDER BY loaded_at DESC, customer_id DESC, policy_type DESC, effective_date DESC,
                 expiration_date DESC, premium DESC) = 1
),
old_claims AS (
    SELECT * EXCLUDE (record_source) FROM claim_history
    WHERE loaded_at < (FROM cutoff)
      AND claim_amount > 0 AND policy_id IN (SELECT policy_id FROM old_policies)
    QUALIFY row_number() OVER (
        PARTITION BY claim_id
        ORDER BY loaded_at DESC, policy_id DESC, claim_date DESC, claim_amount DESC,
                 claim_status DESC) = 1
),
old_payments AS (
    SELECT * EXCLUDE (record_source) FROM payment_history
    WHERE loaded_at < (FROM cutoff)
      AND payment_amount > 0 AND policy_id IN (SELECT policy_id FROM old_policies)
    QUALIFY row_number() OVER (
        PARTITION BY payment_id
        ORDER BY loaded_at DESC, policy_id DESC, payment_date DESC, payment_amount DESC) = 1
),
old_endorsements AS (
    SELECT * EXCLUDE (record_source) FROM endorsement_history
    WHERE loaded_at < (FROM cutoff)
      AND policy_id IN (SELECT policy_id FROM old_policies)
    QUALIFY row_number() OVER (
        PARTITION BY endorsement_id
        ORDER BY loaded_at DESC, policy_id DESC, endorsement_type DESC, endorsement_date DESC,
                 endorsement_amount DESC) = 1
)
