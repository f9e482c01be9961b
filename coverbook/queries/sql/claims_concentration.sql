-- uses: book entries
SELECT row_number() OVER w AS place, customer_id, claims,
       (sum(claims) OVER w)::DECIMAL(18, 2) AS running_claims,
       running_claims / sum(claims) OVER () AS running_share
FROM (
    SELECT customer_id, sum(claimed)::DECIMAL(18, 2) AS claims
    FROM entries WHERE kind = 'claims' GROUP BY ALL
)
WINDOW w AS (ORDER BY claims DESC, customer_id)
