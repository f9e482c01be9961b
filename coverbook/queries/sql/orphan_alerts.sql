-- uses: book
SELECT table_name, foreign_table, key_value, count(DISTINCT [id]) AS records,
       min(loaded_at) AS first_seen, max(loaded_at) AS last_seen
FROM (
    SELECT 'trn_policies' AS table_name, policy_id AS id, customer_id AS key_value, loaded_at,
           'trn_customers' AS foreign_table
    FROM policy_history ANTI JOIN customers USING (customer_id)
    WHERE customer_id IS NOT NULL
    UNION ALL
    SELECT *, 'trn_policies'
    FROM (
        SELECT 'trn_claims', claim_id, policy_id, loaded_at FROM claim_history
        UNION ALL
        SELECT 'trn_payments', payment_id, policy_id, loaded_at FROM payment_history
        UNION ALL
        SELECT 'trn_endorsements', endorsement_id, policy_id, loaded_at FROM endorsement_history
    ) ANTI JOIN policies USING (policy_id)
    WHERE policy_id <> 999999
)
GROUP BY ALL
