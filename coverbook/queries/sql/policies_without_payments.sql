-- uses: book entries
SELECT policy_id, customer_id, policy_type, premium,
       count(*) FILTER (kind = 'claims') AS claim_count, sum(claimed)::DECIMAL(18, 2) AS claims
FROM entries ANTI JOIN payments USING (policy_id)
GROUP BY ALL
