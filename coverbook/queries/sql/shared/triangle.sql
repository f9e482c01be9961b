-- The losses of each loss quarter as they stood at each quarter end.
period_ends AS (
    SELECT (unnest(generate_series(
        date_trunc('quarter', min(loaded_at)), DATE '2026-06-15', INTERVAL 3 MONTH
    )) + INTERVAL 3 MONTH)::DATE - 1 AS valued_on
    FROM claim_history
),
standing AS (
    SELECT * FROM claim_history
    JOIN period_ends ON loaded_at::DATE <= valued_on
    WHERE claim_id IS NOT NULL AND claim_amount > 0
    QUALIFY row_number() OVER (
        PARTITION BY claim_id, valued_on
        ORDER BY loaded_at DESC, policy_id DESC, claim_date DESC, claim_amount DESC,
                 claim_status DESC) = 1
),
triangle AS (
    SELECT year(claim_date) || 'Q' || quarter(claim_date) AS loss_quarter, valued_on,
           count(*) AS claim_count,
           sum(claim_amount)::DECIMAL(18, 2) AS incurred,
           sum(if(claim_status = 'CLOSED', claim_amount, 0))::DECIMAL(18, 2) AS closed_claims
    FROM standing
    WHERE claim_date IS NOT NULL AND claim_status IN ('CLOSED', 'OPEN', 'PENDING')
    GROUP BY ALL
)
