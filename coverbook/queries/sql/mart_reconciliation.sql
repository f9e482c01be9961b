-- uses: book entries calendar
WITH placed AS (
    SELECT policy_type, kind, day, paid + endorsed + claimed AS amount,
           EXISTS (FROM months WHERE day BETWEEN first_day AND last_day) AS monthly,
           EXISTS (
               FROM quarters
               WHERE day BETWEEN first_day AND last_day
                 AND effective_date <= last_day AND expiration_date >= first_day
           ) AS quarterly
    FROM entries WHERE kind IS NOT NULL
    UNION ALL BY NAME
    SELECT policy_type, unnest(['payments', 'endorsements', 'claims']) AS kind, 0 AS amount
    FROM policies
)
SELECT policy_type, kind,
       sum(amount)::DECIMAL(18, 2) AS all_time,
       sum(if(day IS NULL, amount, 0))::DECIMAL(18, 2) AS undated,
       sum(if(monthly, amount, 0))::DECIMAL(18, 2) AS in_monthly,
       sum(if(day IS NOT NULL AND NOT monthly, amount, 0))::DECIMAL(18, 2) AS outside_months,
       sum(if(quarterly, amount, 0))::DECIMAL(18, 2) AS in_quarterly
FROM placed GROUP BY ALL
