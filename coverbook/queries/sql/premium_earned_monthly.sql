-- uses: book entries calendar segment_months
WITH earned AS (
    SELECT yearmonth, policy_type, count(*) AS in_force,
           sum(premium * (least(expiration_date, last_day) - greatest(effective_date, first_day) + 1))
               AS premium_days
    FROM policies JOIN months ON effective_date <= last_day AND expiration_date >= first_day
    WHERE effective_date <= expiration_date
    GROUP BY ALL
)
SELECT yearmonth, policy_type, coalesce(sum(in_force), 0)::BIGINT AS policies_in_force,
       (round(coalesce(sum(premium_days), 0) * 100 / 365)::HUGEINT * 0.01)::DECIMAL(18, 2)
           AS earned_premium,
       sum(paid)::DECIMAL(18, 2) AS total_payments
FROM (FROM segment_months UNION ALL BY NAME FROM earned)
GROUP BY ALL
