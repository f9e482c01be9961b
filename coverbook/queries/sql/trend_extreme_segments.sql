-- uses: book entries calendar segment_months
WITH series AS (
    SELECT policy_type, state, yearmonth, month_index,
           sum(paid)::DECIMAL(18, 2) AS t_payments,
           sum(claimed)::DECIMAL(18, 2) AS t_claims
    FROM segment_months GROUP BY ALL
),
picked AS (
    SELECT policy_type, state FROM series GROUP BY policy_type, state
    QUALIFY row_number() OVER (ORDER BY sum(t_payments - t_claims) DESC, policy_type, state) <= 5
         OR row_number() OVER (ORDER BY sum(t_payments - t_claims), policy_type, state) <= 5
)
SELECT series.*,
       nullif(regr_slope(t_payments, month_index) OVER w, 'NaN') AS payments_slope,
       regr_intercept(t_payments, month_index)
           OVER w + payments_slope * month_index AS payments_trend,
       nullif(regr_slope(t_claims, month_index) OVER w, 'NaN') AS claims_slope,
       regr_intercept(t_claims, month_index) OVER w + claims_slope * month_index AS claims_trend
FROM series JOIN picked
  ON series.policy_type IS NOT DISTINCT FROM picked.policy_type
 AND series.state IS NOT DISTINCT FROM picked.state
WINDOW w AS (PARTITION BY series.policy_type, series.state)
