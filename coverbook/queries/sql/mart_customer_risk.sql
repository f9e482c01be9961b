-- uses: book entries
SELECT customer_id, customer_name, state, industry, policy_type,
       sum(paid)::DECIMAL(18, 2) AS total_payments,
       sum(endorsed)::DECIMAL(18, 2) AS total_endorsements,
       sum(earned)::DECIMAL(18, 2) AS payments_endorsements,
       sum(closed)::DECIMAL(18, 2) AS closed_claims,
       sum(open)::DECIMAL(18, 2) AS open_claims,
       sum(pending)::DECIMAL(18, 2) AS pending_claims,
       sum(claimed)::DECIMAL(18, 2) AS claims,
       sum(earned - claimed)::DECIMAL(18, 2) AS net_income
FROM entries GROUP BY ALL
