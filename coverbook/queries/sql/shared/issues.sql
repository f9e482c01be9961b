-- The quality log of the whole history.
issues AS (
    SELECT 'trn_policies' AS table_name, policy_id AS table_id,
           'expiration_date before effective_date' AS reason,
           'transform data and alert' AS action_taken
    FROM policy_history WHERE expiration_date < effective_date
    UNION
    SELECT 'trn_payments', payment_id, 'negative or zero value', 'remove from transform and alert'
    FROM payment_history WHERE payment_amount <= 0
    UNION
    SELECT 'trn_policies', policy_id, 'missing parent in trn_customers ' || customer_id,
           'record not transformed'
    FROM policy_history ANTI JOIN customers USING (customer_id)
    WHERE customer_id IS NOT NULL
    UNION
    SELECT 'trn_claims', claim_id, 'missing parent in trn_policies ' || policy_id,
           'record not transformed'
    FROM claim_history ANTI JOIN policies USING (policy_id)
    WHERE policy_id IS NOT NULL
    UNION
    SELECT 'trn_payments', payment_id, 'missing parent in trn_policies ' || policy_id,
           'record not transformed'
    FROM payment_history ANTI JOIN policies USING (policy_id)
    WHERE policy_id IS NOT NULL
    UNION
    SELECT 'trn_endorsements', endorsement_id, 'missing parent in trn_policies ' || policy_id,
           'record not transformed'
    FROM endorsement_history ANTI JOIN policies USING (policy_id)
    WHERE policy_id IS NOT NULL
)
