-- uses: book entries calendar segment_months
SELECT yearmonth, policy_type,
       (round(sum(lost) * 100000000 / nullif(sum(earned), 0))::HUGEINT * 0.00000001)
           ::DECIMAL(26, 8) AS loss_ratio
FROM segment_months WHERE yearmonth // 100 = 2025 GROUP BY ALL
