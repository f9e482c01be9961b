-- uses: book entries
SELECT policy_type,
       CASE WHEN day IS NULL OR effective_date IS NULL OR expiration_date IS NULL THEN 'unknown'
            WHEN expiration_date < effective_date THEN 'inverted'
            WHEN day < effective_date THEN 'before'
            WHEN day > expiration_date THEN 'after' ELSE 'within' END AS timing,
       count(*) AS claim_count, sum(claimed)::DECIMAL(18, 2) AS claims
FROM entries WHERE kind = 'claims' GROUP BY ALL
