WITH kept AS (
    SELECT * FROM payment_snapshots AS s
    QUALIFY row_number() OVER (
        PARTITION BY loaded_at, payment_id
        ORDER BY s.policy_id DESC, s.payment_date DESC, s.payment_amount DESC) = 1
)
SELECT *, 'raw_payments' AS record_source
FROM kept AS k
ANTI JOIN payment_history
    USING (payment_id, policy_id, payment_date, payment_amount)
WHERE NOT EXISTS (
    SELECT 1 FROM kept
    WHERE loaded_at < k.loaded_at
      AND payment_id = k.payment_id
      AND policy_id = k.policy_id
      AND payment_date = k.payment_date
      AND payment_amount = k.payment_amount
)
