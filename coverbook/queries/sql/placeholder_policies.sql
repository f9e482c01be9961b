-- uses: book
WITH placeholders AS (
    SELECT policy_id FROM claim_history
    UNION SELECT policy_id FROM payment_history
    UNION SELECT policy_id FROM endorsement_history
    EXCEPT SELECT policy_id FROM policies
),
facts AS (
    SELECT policy_id, claim_amount FROM claim_history
    WHERE policy_id IS NOT NULL AND claim_amount > 0
    QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY loaded_at DESC, policy_id DESC) = 1
    UNION ALL BY NAME
    SELECT policy_id, payment_amount FROM payment_history
    WHERE policy_id IS NOT NULL AND payment_amount > 0
    QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY loaded_at DESC) = 1
    UNION ALL BY NAME
    SELECT policy_id, endorsement_amount FROM endorsement_history
    WHERE policy_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY endorsement_id
        ORDER BY loaded_at DESC, policy_id DESC, endorsement_type DESC, endorsement_date DESC,
                 endorsement_amount DESC) = 1
)
SELECT policy_id, count(facts.policy_id) AS facts,
       coalesce(sum(payment_amount), 0)::DECIMAL(18, 2) AS total_payments,
       coalesce(sum(endorsement_amount), 0)::DECIMAL(18, 2) AS total_endorsements,
       coalesce(sum(claim_amount), 0)::DECIMAL(18, 2) AS total_claims
FROM placeholders LEFT JOIN facts USING (policy_id)
WHERE policy_id IS NOT NULL
GROUP BY ALL
