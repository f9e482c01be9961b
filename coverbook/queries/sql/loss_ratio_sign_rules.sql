-- uses: book entries
WITH absolute_payments AS (
    SELECT policy_type, abs(payment_amount) AS paid
    FROM payment_history AS h JOIN policies USING (policy_id)
    WHERE payment_amount <> 0
    QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY h.loaded_at DESC) = 1
),
ruled AS (
    SELECT unnest(['as_sent', 'endorsement_by_type', 'payments_absolute']) AS rule, policy_type,
           unnest([earned, paid, endorsed]) AS earned, lost
    FROM entries
    UNION ALL
    SELECT 'endorsement_by_type', policy_type,
           CASE WHEN endorsement_type = 'Coverage Increase' THEN abs(endorsement_amount)
                WHEN endorsement_type IN ('Coverage Decrease', 'Cancellation')
                    THEN -abs(endorsement_amount)
                ELSE endorsement_amount END, 0
    FROM endorsements JOIN policies USING (policy_id)
    UNION ALL
    SELECT 'payments_absolute', policy_type, paid, 0 FROM absolute_payments
)
SELECT rule, policy_type,
       sum(earned)::DECIMAL(18, 2) AS income,
       sum(lost)::DECIMAL(18, 2) AS losses,
       (round(sum(lost) * 100000000 / nullif(sum(earned), 0))::HUGEINT * 0.00000001)
           ::DECIMAL(26, 8) AS loss_ratio
FROM ruled GROUP BY ALL
