WITH kept AS (
    SELECT * FROM payment_snapshots WHERE payment_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY loaded_at, payment_id
        ORDER BY policy_id DESC, payment_date DESC, payment_amount DESC) = 1
),
steps AS (
    SELECT lag(loaded_at) OVER (ORDER BY loaded_at) AS eve, loaded_at AS night
    FROM (SELECT DISTINCT loaded_at FROM payment_snapshots)
    QUALIFY eve IS NOT NULL
)
SELECT night AS loaded_at, payment_id,
       CASE WHEN o.loaded_at IS NULL THEN 'added'
            WHEN n.loaded_at IS NULL THEN 'removed' ELSE 'changed' END AS change,
       o.payment_amount AS old_amount, n.payment_amount AS new_amount
FROM (FROM kept JOIN steps ON loaded_at = eve) AS o
FULL JOIN (FROM kept JOIN steps ON loaded_at = night) AS n USING (night, payment_id)
WHERE change <> 'changed'
   OR (o.policy_id, o.payment_date, o.payment_amount)
      IS DISTINCT FROM (n.policy_id, n.payment_date, n.payment_amount)
