-- uses: book entries
SELECT policy_id, premium,
       sum(paid)::DECIMAL(18, 2) AS total_payments,
       sum(endorsed)::DECIMAL(18, 2) AS total_endorsements,
       sum(earned)::DECIMAL(18, 2) AS total_pe,
       sum(closed)::DECIMAL(18, 2) AS closed_claims,
       sum(open)::DECIMAL(18, 2) AS open_claims,
       sum(pending)::DECIMAL(18, 2) AS pending_claims,
       sum(claimed)::DECIMAL(18, 2) AS total_claims,
       sum(earned - claimed)::DECIMAL(18, 2) AS net_income
FROM entries WHERE kind IS NULL OR year(day) = 2025
GROUP BY policy_id, premium
