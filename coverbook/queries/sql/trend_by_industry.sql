-- uses: book entries calendar segment_months
WITH series AS (
    SELECT industry, yearmonth, month_index,
           sum(paid)::DECIMAL(18, 2) AS t_payments,
           sum(claimed)::DECIMAL(18, 2) AS t_claims
    FROM segment_months GROUP BY ALL
)
SELECT series.*,
       nullif(regr_slope(t_payments, month_index) OVER w, 'NaN') AS payments_slope,
       regr_intercept(t_payments, month_index)
           OVER w + payments_slope * month_index AS payments_trend,
       nullif(regr_slope(t_claims, month_index) OVER w, 'NaN') AS claims_slope,
       regr_intercept(t_claims, month_index) OVER w + claims_slope * month_index AS claims_trend
FROM series
WINDOW w AS (PARTITION BY series.industry)
