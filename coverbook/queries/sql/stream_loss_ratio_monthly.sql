-- uses: book entries
SELECT (year(day) * 100 + month(day))::INTEGER AS yearmonth, policy_type,
       sum(earned)::DECIMAL(18, 2) AS income,
       sum(lost)::DECIMAL(18, 2) AS losses,
       (round(sum(lost) * 100000000 / nullif(sum(earned), 0))::HUGEINT * 0.00000001)
           ::DECIMAL(26, 8) AS loss_ratio
FROM entries WHERE day IS NOT NULL GROUP BY ALL
