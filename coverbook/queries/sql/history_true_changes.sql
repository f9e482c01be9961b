WITH timeline AS (
    SELECT *, true AS sent FROM policy_snapshots
    QUALIFY row_number() OVER (
        PARTITION BY loaded_at, policy_id
        ORDER BY customer_id DESC, policy_type DESC, effective_date DESC, expiration_date DESC,
                 premium DESC) = 1
    UNION ALL
    SELECT * EXCLUDE (record_source), false FROM policy_history
    QUALIFY row_number() OVER (PARTITION BY policy_id ORDER BY loaded_at DESC) = 1
)
SELECT * EXCLUDE (sent), 'raw_policies' AS record_source
FROM timeline
WHERE policy_id IS NOT NULL
QUALIFY sent AND (customer_id, policy_type, effective_date, expiration_date, premium)
    IS DISTINCT FROM lag((customer_id, policy_type, effective_date, expiration_date, premium))
        OVER (PARTITION BY policy_id ORDER BY sent, loaded_at)
