-- uses: book entries
SELECT row_number() OVER (ORDER BY loss_ratio DESC, customer_id)::INTEGER AS place, *
FROM (
    SELECT customer_id, customer_name,
           sum(paid)::DECIMAL(18, 2) AS t_payments,
           sum(endorsed)::DECIMAL(18, 2) AS t_endorsements,
           sum(closed)::DECIMAL(18, 2) AS t_closed_claims,
           sum(open)::DECIMAL(18, 2) AS t_open_claims,
           sum(pending)::DECIMAL(18, 2) AS t_pending_claims,
           (round(sum(lost) * 100000000 / nullif(sum(earned), 0))::HUGEINT * 0.00000001)
               ::DECIMAL(26, 8) AS loss_ratio
    FROM entries GROUP BY ALL
)
WHERE loss_ratio > 1
QUALIFY place <= 10
