-- uses: triangle
WITH aged AS (
    SELECT *, ((year(valued_on) - loss_quarter[:-3]::INTEGER) * 4
               + quarter(valued_on) - loss_quarter[-1]::INTEGER)::INTEGER AS age
    FROM triangle WHERE valued_on <= DATE '2026-03-31' AND age >= 0
),
factors AS (
    SELECT a.age, coalesce(sum(b.incurred), 0) / sum(a.incurred) AS factor
    FROM aged AS a LEFT JOIN aged AS b ON a.loss_quarter = b.loss_quarter AND b.age = a.age + 1
    WHERE a.valued_on < DATE '2026-03-31'
    GROUP BY a.age
)
SELECT *, incurred * to_ultimate AS ultimate, ultimate - closed_claims AS reserve
FROM (
    SELECT loss_quarter, age, incurred, closed_claims,
           (SELECT coalesce(product(factor), 1) FROM factors WHERE age >= aged.age) AS to_ultimate
    FROM aged WHERE valued_on = DATE '2026-03-31'
)
