-- Every segment in every reported month, with its sums.
segment_months AS (
    SELECT policy_type, state, industry, yearmonth, month_index,
           coalesce(sum(COLUMNS([
               'paid', 'endorsed', 'closed', 'open', 'pending', 'claimed', 'earned', 'lost'
           ])), 0)
    FROM (
        SELECT *, date_trunc('month', day)::DATE AS first_day FROM entries
        UNION ALL BY NAME
        SELECT *, unnest((SELECT list(first_day) FROM months)) AS first_day
        FROM (SELECT DISTINCT policy_type, state, industry FROM cover)
    ) JOIN months USING (first_day)
    GROUP BY policy_type, state, industry, yearmonth, month_index
)
