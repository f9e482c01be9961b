-- uses: book entries start_of_month old_book
WITH old_entries AS (
    SELECT customer_id, customer_name, state, industry, policy_type,
           coalesce(COLUMNS(['paid', 'endorsed', 'closed', 'open', 'pending', 'claimed']), 0),
           coalesce(f.paid, f.endorsed, 0) AS earned
    FROM old_policies JOIN old_customers USING (customer_id) LEFT JOIN (
        SELECT policy_id, payment_amount AS paid FROM old_payments
        UNION ALL BY NAME
        SELECT policy_id, endorsement_amount AS endorsed FROM old_endorsements
        UNION ALL BY NAME
        SELECT policy_id, claim_amount AS claimed,
               if(claim_status = 'CLOSED', claim_amount, 0) AS closed,
               if(claim_status = 'OPEN', claim_amount, 0) AS open,
               if(claim_status = 'PENDING', claim_amount, 0) AS pending
        FROM old_claims
    ) AS f USING (policy_id)
),
both_marts AS (
    SELECT is_new, customer_id, customer_name, state, industry, policy_type,
           sum(paid)::DECIMAL(18, 2) AS total_payments,
           sum(endorsed)::DECIMAL(18, 2) AS total_endorsements,
           sum(earned)::DECIMAL(18, 2) AS payments_endorsements,
           sum(closed)::DECIMAL(18, 2) AS closed_claims,
           sum(open)::DECIMAL(18, 2) AS open_claims,
           sum(pending)::DECIMAL(18, 2) AS pending_claims,
           sum(claimed)::DECIMAL(18, 2) AS claims,
           sum(earned - claimed)::DECIMAL(18, 2) AS net_income
    FROM (
        SELECT *, true AS is_new FROM entries
        UNION ALL BY NAME
        SELECT *, false AS is_new FROM old_entries
    )
    GROUP BY ALL
),
one_sided AS (
    SELECT * EXCLUDE (is_new), max(is_new) AS is_new FROM both_marts GROUP BY ALL HAVING count(*) = 1
)
SELECT CASE WHEN count(*) OVER account = 2 THEN 'updated'
            WHEN is_new THEN 'inserted' ELSE 'deleted' END AS action,
       * EXCLUDE (is_new)
FROM one_sided
WINDOW account AS (PARTITION BY customer_id, policy_type)
QUALIFY is_new OR action = 'deleted'
