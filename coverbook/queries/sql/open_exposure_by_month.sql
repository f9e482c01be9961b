-- uses: book
WITH period_ends AS (
    SELECT (unnest(generate_series(
        date_trunc('month', min(loaded_at)), DATE '2026-06-15', INTERVAL 1 MONTH
    )) + INTERVAL 1 MONTH)::DATE - 1 AS valued_on
    FROM claim_history
),
standing AS (
    SELECT * FROM claim_history
    JOIN (SELECT policy_id, policy_type FROM policies) USING (policy_id)
    JOIN period_ends ON loaded_at::DATE <= valued_on
    WHERE claim_id IS NOT NULL AND claim_amount > 0
    QUALIFY row_number() OVER (
        PARTITION BY claim_id, valued_on
        ORDER BY loaded_at DESC, policy_id DESC, claim_date DESC, claim_amount DESC,
                 claim_status DESC) = 1
)
SELECT (year(valued_on) * 100 + month(valued_on))::INTEGER AS yearmonth, policy_type,
       count(*) AS claim_count,
       sum(if(claim_status = 'OPEN', claim_amount, 0))::DECIMAL(18, 2) AS open_claims,
       sum(if(claim_status = 'PENDING', claim_amount, 0))::DECIMAL(18, 2) AS pending_claims
FROM standing
WHERE claim_status IN ('OPEN', 'PENDING')
GROUP BY ALL
