-- uses: book entries calendar segment_months
SELECT yearmonth, policy_type, state, (count(*) OVER w)::INTEGER AS months,
       (sum(sum(earned)) OVER w)::DECIMAL(18, 2) AS income,
       (sum(sum(lost)) OVER w)::DECIMAL(18, 2) AS losses,
       (round(losses::DECIMAL(38, 2) * 100000000 / nullif(income, 0))::HUGEINT * 0.00000001)
           ::DECIMAL(26, 8) AS loss_ratio
FROM segment_months
GROUP BY yearmonth, policy_type, state
WINDOW w AS (PARTITION BY policy_type, state ORDER BY yearmonth ROWS 11 PRECEDING)
