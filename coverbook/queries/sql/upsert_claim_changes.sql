-- uses: book start_of_year old_book
SELECT n.*,
       CASE WHEN o.loaded_at IS NULL THEN 'inserted'
            WHEN o IS DISTINCT FROM n THEN 'updated' ELSE 'unchanged' END AS action
FROM claims AS n LEFT JOIN old_claims AS o ON o.claim_id IS NOT DISTINCT FROM n.claim_id
