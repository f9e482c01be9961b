-- uses: book entries
SELECT row_number() OVER (ORDER BY loss_ratio DESC, policy_type)::INTEGER AS place, *
FROM (
    SELECT policy_type,
           (round(sum(lost) * 100000000 / nullif(sum(earned), 0))::HUGEINT * 0.00000001)
               ::DECIMAL(26, 8) AS loss_ratio
    FROM entries GROUP BY policy_type
)
