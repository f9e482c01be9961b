-- uses: book entries calendar segment_months
WITH series AS (
    SELECT policy_type, yearmonth, month_index,
           sum(paid)::DECIMAL(18, 2) AS t_payments,
           sum(closed)::DECIMAL(18, 2) AS t_closed_claims,
           sum(open)::DECIMAL(18, 2) AS t_open_claims,
           sum(pending)::DECIMAL(18, 2) AS t_pending_claims,
           sum(claimed)::DECIMAL(18, 2) AS t_claims
    FROM segment_months GROUP BY ALL
)
SELECT series.*,
       nullif(regr_slope(t_payments, month_index) OVER w, 'NaN') AS payments_slope,
       regr_intercept(t_payments, month_index)
           OVER w + payments_slope * month_index AS payments_trend,
       nullif(regr_slope(t_closed_claims + t_open_claims + t_pending_claims, month_index)
           OVER w, 'NaN') AS claims_slope,
       regr_intercept(t_closed_claims + t_open_claims + t_pending_claims, month_index)
           OVER w + claims_slope * month_index AS claims_trend
FROM series
WINDOW w AS (PARTITION BY series.policy_type)
