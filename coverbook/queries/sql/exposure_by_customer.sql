-- uses: book entries calendar policy_quarters
SELECT customer_name, yearquarter,
       sum(earned - claimed)::DECIMAL(18, 2) AS net_income,
       sum(claimed)::DECIMAL(18, 2) AS claims,
       sum(earned)::DECIMAL(18, 2) AS payments_endorsements
FROM policy_quarters GROUP BY ALL
