-- uses: book
SELECT *, row_number() OVER (PARTITION BY dimension ORDER BY member) AS place
FROM (
    SELECT DISTINCT unnest(['policy_type', 'state', 'industry', 'customer_name']) AS dimension,
                    unnest([policy_type, state, industry, customer_name]) AS member
    FROM cover
)
