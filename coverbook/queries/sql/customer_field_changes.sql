SELECT * FROM (
    SELECT n.customer_id, n.loaded_at AS changed_at,
           unnest(['customer_name', 'state', 'industry']) AS field,
           unnest([o.customer_name, o.state, o.industry]) AS old_value,
           unnest([n.customer_name, n.state, n.industry]) AS new_value
    FROM customer_history AS n
    ASOF JOIN customer_history AS o ON n.customer_id = o.customer_id AND n.loaded_at > o.loaded_at
)
WHERE old_value IS DISTINCT FROM new_value
