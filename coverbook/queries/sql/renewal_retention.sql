-- uses: book
WITH terms AS (
    SELECT *,
           row_number() OVER (
               PARTITION BY customer_id, policy_type, expiration_date ORDER BY policy_id) AS ending,
           row_number() OVER (
               PARTITION BY customer_id, policy_type, effective_date ORDER BY policy_id) AS starting
    FROM policies WHERE policy_id IS NOT NULL AND effective_date <= expiration_date
),
sums AS (
    SELECT a.policy_type, strftime(a.expiration_date, '%Y%m')::INTEGER AS yearmonth,
           count(*) AS expired, count(b.policy_id) AS renewed,
           coalesce(sum(a.premium + 0 * b.premium), 0)::DECIMAL(18, 2) AS old_premium,
           coalesce(sum(b.premium + 0 * a.premium), 0)::DECIMAL(18, 2) AS new_premium
    FROM terms AS a LEFT JOIN terms AS b
      ON a.customer_id = b.customer_id AND a.policy_type IS NOT DISTINCT FROM b.policy_type
     AND a.expiration_date + 1 = b.effective_date AND a.ending = b.starting
    WHERE a.expiration_date < DATE '2026-06-15'
    GROUP BY ALL
)
SELECT policy_type, yearmonth, expired, renewed,
       (round(renewed * 1e8 / expired)::BIGINT * 0.00000001)::DECIMAL(26, 8) AS retention,
       old_premium, new_premium,
       (round((new_premium - old_premium)::DECIMAL(38, 2) * 10000000000
              / nullif(old_premium * 100, 0))::BIGINT * 0.00000001)::DECIMAL(26, 8) AS rate_change
FROM sums
