-- uses: snapshot_objects typed_objects
WITH kept AS (
    SELECT * FROM typed_objects AS s
    QUALIFY row_number() OVER (
        PARTITION BY loaded_at, endorsement_id
        ORDER BY s.policy_id DESC, s.endorsement_type DESC, s.endorsement_date DESC,
                 s.endorsement_amount DESC) = 1
)
SELECT *, 'raw_endorsements' AS record_source
FROM kept AS k
ANTI JOIN endorsement_history
    USING (endorsement_id, policy_id, endorsement_type, endorsement_date, endorsement_amount)
WHERE NOT EXISTS (
    SELECT 1 FROM kept
    WHERE loaded_at < k.loaded_at
      AND endorsement_id = k.endorsement_id
      AND policy_id = k.policy_id
      AND endorsement_type = k.endorsement_type
      AND endorsement_date = k.endorsement_date
      AND endorsement_amount = k.endorsement_amount
)
