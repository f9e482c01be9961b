SELECT claim_id, policy_id, claim_seen_at, policy_seen_at,
       (policy_seen_at::DATE - claim_seen_at::DATE)::INTEGER AS waited_days
FROM (SELECT claim_id, policy_id, min(loaded_at) AS claim_seen_at FROM claim_history GROUP BY ALL)
LEFT JOIN (SELECT policy_id, min(loaded_at) AS policy_seen_at FROM policy_history GROUP BY ALL)
    USING (policy_id)
WHERE claim_id IS NOT NULL AND policy_id IS NOT NULL
  AND (policy_seen_at IS NULL OR policy_seen_at > claim_seen_at)
