-- Every policy in every reported quarter in which it is in force, with its sums.
policy_quarters AS (
    SELECT policy_id, customer_id, customer_name, yearquarter, first_day,
           sum(if(day BETWEEN first_day AND last_day, COLUMNS([
               'paid', 'endorsed', 'closed', 'open', 'pending', 'claimed', 'earned', 'lost'
           ]), 0))
    FROM entries JOIN quarters ON effective_date <= last_day AND expiration_date >= first_day
    GROUP BY policy_id, customer_id, customer_name, yearquarter, first_day
)
