-- uses: book
SELECT claim_id, c.policy_id, claim_date, p.loaded_at AS version_loaded_at, customer_id,
       policy_type, premium
FROM claims AS c
LEFT JOIN policy_history AS p ON p.policy_id = c.policy_id AND p.loaded_at::DATE <= claim_date
QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY p.loaded_at DESC) = 1
