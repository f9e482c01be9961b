-- uses: book entries
SELECT policy_type,
       sum(paid)::DECIMAL(18, 2) AS type_total_payments,
       sum(endorsed)::DECIMAL(18, 2) AS type_total_endorsements,
       sum(earned)::DECIMAL(18, 2) AS type_payments_endorsements,
       sum(closed)::DECIMAL(18, 2) AS closed_claims,
       sum(open)::DECIMAL(18, 2) AS open_claims,
       sum(pending)::DECIMAL(18, 2) AS pending_claims,
       sum(claimed)::DECIMAL(18, 2) AS type_claims,
       sum(earned - claimed)::DECIMAL(18, 2) AS net_income,
       (round(sum(lost) * 100000000 / nullif(sum(earned), 0))::HUGEINT * 0.00000001)
           ::DECIMAL(26, 8) AS loss_ratio
FROM entries GROUP BY policy_type
