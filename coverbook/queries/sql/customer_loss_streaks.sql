-- uses: book entries calendar policy_quarters
WITH losing AS (
    SELECT customer_id, yearquarter, first_day, sum(earned - claimed) AS net
    FROM policy_quarters GROUP BY ALL HAVING net < 0
)
SELECT customer_id, min(yearquarter) AS first_quarter, max(yearquarter) AS last_quarter,
       count(*)::INTEGER AS quarters, sum(net)::DECIMAL(18, 2) AS net_income
FROM (
    SELECT *, year(first_day) * 4 + quarter(first_day)
              - row_number() OVER (PARTITION BY customer_id ORDER BY first_day) AS streak
    FROM losing
)
GROUP BY customer_id, streak
HAVING count(*) > 1
