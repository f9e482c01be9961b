-- uses: book entries
SELECT state, policy_type,
       row_number() OVER (PARTITION BY state, policy_type ORDER BY loss_ratio DESC, customer_id)
           ::INTEGER AS place,
       customer_id, income, losses, loss_ratio
FROM (
    SELECT state, policy_type, customer_id,
           sum(earned)::DECIMAL(18, 2) AS income,
           sum(lost)::DECIMAL(18, 2) AS losses,
           (round(sum(lost) * 100000000 / nullif(sum(earned), 0))::HUGEINT * 0.00000001)
               ::DECIMAL(26, 8) AS loss_ratio
    FROM entries GROUP BY ALL
)
WHERE loss_ratio > 1
QUALIFY place <= 10
