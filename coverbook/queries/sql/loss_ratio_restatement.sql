-- uses: book entries start_of_year old_book
WITH both_books AS (
    SELECT 'now' AS known_at, policy_type, day, earned, lost FROM entries
    UNION ALL
    SELECT 'year_end', policy_type, day, earned, lost
    FROM old_policies LEFT JOIN (
        SELECT policy_id, payment_date AS day, payment_amount AS earned, 0 AS lost FROM old_payments
        UNION ALL
        SELECT policy_id, endorsement_date, coalesce(endorsement_amount, 0), 0 FROM old_endorsements
        UNION ALL
        SELECT policy_id, claim_date, 0, claim_amount FROM old_claims
        WHERE claim_status IN ('CLOSED', 'OPEN', 'PENDING')
    ) USING (policy_id)
)
SELECT known_at, policy_type,
       sum(earned)::DECIMAL(18, 2) AS income,
       sum(lost)::DECIMAL(18, 2) AS losses,
       (round(sum(lost) * 100000000 / nullif(sum(earned), 0))::HUGEINT * 0.00000001)
           ::DECIMAL(26, 8) AS loss_ratio
FROM (
    SELECT known_at, policy_type, if(year(day) = 2025, COLUMNS(['earned', 'lost']), 0)
    FROM both_books
)
GROUP BY ALL
