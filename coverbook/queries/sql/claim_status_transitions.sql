WITH versions AS (
    SELECT * FROM claim_history WHERE claim_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY claim_id, loaded_at
        ORDER BY policy_id DESC, claim_date DESC, claim_amount DESC, claim_status DESC) = 1
),
runs AS (
    SELECT * FROM versions
    QUALIFY [claim_status] IS DISTINCT FROM
            lag([claim_status]) OVER (PARTITION BY claim_id ORDER BY loaded_at)
)
SELECT a.claim_status AS from_status, b.claim_status AS to_status, count(*) AS moves,
       count(DISTINCT a.claim_id) AS claim_count,
       avg(b.loaded_at::DATE - a.loaded_at::DATE) AS mean_days,
       max(b.loaded_at::DATE - a.loaded_at::DATE)::INTEGER AS max_days
FROM runs AS b ASOF JOIN runs AS a ON a.claim_id = b.claim_id AND b.loaded_at > a.loaded_at
GROUP BY ALL
