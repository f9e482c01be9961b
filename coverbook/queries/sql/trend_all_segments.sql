-- uses: book entries calendar segment_months
WITH series AS (
    SELECT grouping(policy_type, state, industry)::INTEGER AS level, policy_type, state, industry,
           month_index, sum(paid) AS paid, sum(claimed) AS claimed
    FROM (FROM segment_months UNION ALL BY NAME SELECT policy_type, state, industry FROM cover)
    GROUP BY month_index, CUBE (policy_type, state, industry)
)
SELECT level, policy_type, state, industry,
       nullif(regr_slope(paid, month_index), 'NaN') AS payments_slope,
       nullif(regr_intercept(paid, month_index), 'NaN') AS payments_intercept,
       nullif(regr_slope(claimed, month_index), 'NaN') AS claims_slope,
       nullif(regr_intercept(claimed, month_index), 'NaN') AS claims_intercept
FROM series GROUP BY ALL
