-- One row per fact of the book and one of zeros per policy, with the policy's columns.
entries AS (
    SELECT *, paid + endorsed AS earned, closed + open + pending AS lost
    FROM (
        SELECT * EXCLUDE (amount, status),
               if(kind = 'payments', amount, 0) AS paid,
               if(kind = 'endorsements', coalesce(amount, 0), 0) AS endorsed,
               if(status = 'CLOSED', amount, 0) AS closed,
               if(status = 'OPEN', amount, 0) AS open,
               if(status = 'PENDING', amount, 0) AS pending,
               if(kind = 'claims', amount, 0) AS claimed
        FROM (
            SELECT * FROM cover
            UNION ALL BY NAME
            SELECT * FROM cover JOIN (
                SELECT policy_id, 'claims' AS kind, claim_date AS day, claim_amount AS amount,
                       claim_status AS status
                FROM claims
                UNION ALL
                SELECT policy_id, 'payments', payment_date, payment_amount, NULL FROM payments
                UNION ALL
                SELECT policy_id, 'endorsements', endorsement_date, endorsement_amount, NULL
                FROM endorsements
            ) USING (policy_id)
        )
    )
)
