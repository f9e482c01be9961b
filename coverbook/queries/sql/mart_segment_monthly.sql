-- uses: book entries calendar segment_months
SELECT yearmonth, policy_type, state, industry,
       sum(paid)::DECIMAL(18, 2) AS total_payments,
       sum(closed)::DECIMAL(18, 2) AS closed_claims,
       sum(open)::DECIMAL(18, 2) AS open_claims,
       sum(pending)::DECIMAL(18, 2) AS pending_claims,
       sum(claimed)::DECIMAL(18, 2) AS claims
FROM segment_months GROUP BY ALL
