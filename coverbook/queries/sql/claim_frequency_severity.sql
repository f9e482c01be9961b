-- uses: book entries
SELECT policy_type, year(effective_date)::INTEGER AS policy_year,
       count(*) FILTER (kind IS NULL) AS policies,
       sum(covered_until - effective_date + 1) FILTER (kind IS NULL) / 365 AS policy_years,
       count(kind) AS claim_count,
       sum(lost)::DECIMAL(18, 2) AS losses,
       claim_count / policy_years AS frequency,
       losses / nullif(claim_count, 0) AS severity
FROM (
    SELECT *, least(expiration_date, DATE '2026-06-15') AS covered_until
    FROM entries WHERE expiration_date IS NOT NULL
)
WHERE effective_date <= covered_until
  AND (kind IS NULL OR lost > 0 AND day BETWEEN effective_date AND covered_until)
GROUP BY policy_type, policy_year
