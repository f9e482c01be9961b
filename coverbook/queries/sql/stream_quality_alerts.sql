SELECT table_name, table_id, reason, min(loaded_at) AS first_seen, max(loaded_at) AS last_seen,
       count(*) AS versions
FROM (
    SELECT 'trn_policies' AS table_name, policy_id AS table_id,
           'expiration_date before effective_date' AS reason, loaded_at
    FROM policy_history WHERE expiration_date < effective_date
    UNION ALL
    SELECT 'trn_payments', payment_id, 'negative or zero value', loaded_at
    FROM payment_history WHERE payment_amount <= 0
)
GROUP BY ALL
