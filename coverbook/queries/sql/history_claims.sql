WITH kept AS (
    SELECT * REPLACE (upper(regexp_replace(s.claim_status, '^ +| +$', '', 'g')) AS claim_status)
    FROM claim_snapshots AS s
    QUALIFY row_number() OVER (
        PARTITION BY loaded_at, claim_id, policy_id
        ORDER BY s.claim_date DESC, s.claim_amount DESC, s.claim_status DESC) = 1
)
SELECT *, 'raw_claims' AS record_source
FROM kept AS k
ANTI JOIN claim_history
    USING (claim_id, policy_id, claim_date, claim_amount, claim_status)
WHERE NOT EXISTS (
    SELECT 1 FROM kept
    WHERE loaded_at < k.loaded_at
      AND claim_id = k.claim_id
      AND policy_id = k.policy_id
      AND claim_date = k.claim_date
      AND claim_amount = k.claim_amount
      AND claim_status = k.claim_status
)
