SELECT * EXCLUDE (loaded_at, record_source), loaded_at AS valid_from,
       lead(loaded_at) OVER (PARTITION BY policy_id ORDER BY loaded_at) AS valid_to,
       valid_to IS NULL AS is_current
FROM (
    SELECT * FROM policy_history WHERE policy_id IS NOT NULL
    QUALIFY (customer_id, policy_type, effective_date, expiration_date, premium)
        IS DISTINCT FROM lag((customer_id, policy_type, effective_date, expiration_date, premium))
            OVER (PARTITION BY policy_id ORDER BY loaded_at)
)
