WITH versions AS (
    SELECT 'policies' AS feed, policy_id AS record_id, loaded_at,
           (expiration_date < effective_date) IS TRUE AS bad
    FROM policy_history
    UNION ALL
    SELECT 'payments', payment_id, loaded_at, (payment_amount <= 0) IS TRUE FROM payment_history
)
SELECT feed, record_id, min(loaded_at) AS started_at,
       arg_max_null(next_load, loaded_at) AS fixed_at, count(*) AS versions
FROM (
    SELECT *, lead(loaded_at) OVER w AS next_load, count(*) FILTER (NOT bad) OVER w AS good_so_far
    FROM versions WHERE record_id IS NOT NULL
    WINDOW w AS (PARTITION BY feed, record_id ORDER BY loaded_at)
)
WHERE bad
GROUP BY feed, record_id, good_so_far
