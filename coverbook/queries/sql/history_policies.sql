WITH kept AS (
    SELECT * FROM policy_snapshots AS s
    QUALIFY row_number() OVER (
        PARTITION BY loaded_at, policy_id
        ORDER BY s.customer_id DESC, s.policy_type DESC, s.effective_date DESC,
                 s.expiration_date DESC, s.premium DESC) = 1
)
SELECT *, 'raw_policies' AS record_source
FROM kept AS k
ANTI JOIN policy_history
    USING (policy_id, customer_id, policy_type, effective_date, expiration_date, premium)
WHERE NOT EXISTS (
    SELECT 1 FROM kept
    WHERE loaded_at < k.loaded_at
      AND policy_id = k.policy_id
      AND customer_id = k.customer_id
      AND policy_type = k.policy_type
      AND effective_date = k.effective_date
      AND expiration_date = k.expiration_date
      AND premium = k.premium
)
