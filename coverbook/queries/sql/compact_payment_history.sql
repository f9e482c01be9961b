SELECT * FROM payment_history
QUALIFY payment_id IS NULL
     OR (policy_id, payment_date, payment_amount) IS DISTINCT FROM
        lag((policy_id, payment_date, payment_amount))
            OVER (PARTITION BY payment_id ORDER BY loaded_at)
