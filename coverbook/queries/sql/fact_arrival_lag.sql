WITH firsts AS (
    SELECT *, greatest(loaded_at::DATE - day, 0) AS days
    FROM (
        SELECT 'claims' AS feed, claim_id AS id, claim_date AS day, loaded_at FROM claim_history
        UNION ALL
        SELECT 'payments', payment_id, payment_date, loaded_at FROM payment_history
        UNION ALL
        SELECT 'endorsements', endorsement_id, endorsement_date, loaded_at FROM endorsement_history
    )
    WHERE id IS NOT NULL AND day IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY feed, id ORDER BY loaded_at, day) = 1
)
SELECT feed, (year(day) * 100 + month(day))::INTEGER AS yearmonth, count(*) AS records,
       count(*) FILTER (days > 7) AS over_7_days,
       count(*) FILTER (days > 30) AS over_30_days,
       count(*) FILTER (days > 90) AS over_90_days,
       avg(days) AS mean_days, max(days)::INTEGER AS max_days
FROM firsts GROUP BY ALL
