-- uses: book entries
WITH RECURSIVE owners AS (
    SELECT DISTINCT policy_id, customer_id FROM policy_history SEMI JOIN customers USING (customer_id)
),
links AS (
    SELECT DISTINCT a.customer_id AS one, b.customer_id AS other
    FROM owners AS a JOIN owners AS b USING (policy_id)
    WHERE one <> other
),
reachable AS (
    SELECT one AS customer_id, one AS reached FROM links
    UNION
    SELECT customer_id, other FROM reachable JOIN links ON reached = one
)
SELECT group_id, count(DISTINCT customer_id) AS customers,
       coalesce(sum(earned), 0)::DECIMAL(18, 2) AS income,
       coalesce(sum(lost), 0)::DECIMAL(18, 2) AS losses,
       (round(sum(lost) * 100000000 / nullif(sum(earned), 0))::HUGEINT * 0.00000001)
           ::DECIMAL(26, 8) AS loss_ratio
FROM (SELECT customer_id, min(reached) AS group_id FROM reachable GROUP BY ALL)
LEFT JOIN entries USING (customer_id)
GROUP BY group_id
