WITH kept AS (
    SELECT * FROM customer_snapshots AS s
    QUALIFY row_number() OVER (
        PARTITION BY loaded_at, customer_id
        ORDER BY s.customer_name DESC, s.state DESC, s.industry DESC) = 1
)
SELECT *, 'raw_customers' AS record_source
FROM kept AS k
ANTI JOIN customer_history
    USING (customer_id, customer_name, state, industry)
WHERE NOT EXISTS (
    SELECT 1 FROM kept
    WHERE loaded_at < k.loaded_at
      AND customer_id = k.customer_id
      AND customer_name = k.customer_name
      AND state = k.state
      AND industry = k.industry
)
