-- uses: book entries
SELECT grouping(policy_type, state, industry)::INTEGER AS level, policy_type, state, industry,
       count(*) FILTER (kind IS NULL) AS policies,
       sum(earned)::DECIMAL(18, 2) AS income,
       sum(lost)::DECIMAL(18, 2) AS losses,
       (round(sum(lost) * 100000000 / nullif(sum(earned), 0))::HUGEINT * 0.00000001)
           ::DECIMAL(26, 8) AS loss_ratio
FROM entries GROUP BY CUBE (policy_type, state, industry) HAVING count(*) > 0
