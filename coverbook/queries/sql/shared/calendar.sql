-- The reported months and quarters: from the first payment through the run date.
months AS (
    SELECT first_day, last_day(first_day) AS last_day,
           (year(first_day) * 100 + month(first_day))::INTEGER AS yearmonth,
           (row_number() OVER (ORDER BY first_day) - 1)::INTEGER AS month_index
    FROM (
        SELECT unnest(generate_series(
            date_trunc('month', min(payment_date)), DATE '2026-06-15', INTERVAL 1 MONTH
        ))::DATE AS first_day
        FROM payments
    )
),
quarters AS (
    SELECT first_day, last_day(first_day + INTERVAL 2 MONTH) AS last_day,
           year(first_day) || 'Q' || quarter(first_day) AS yearquarter
    FROM (SELECT DISTINCT date_trunc('quarter', first_day)::DATE AS first_day FROM months)
)
