SELECT 'customers' AS feed,
       unnest(['customer_id', 'customer_name', 'state', 'industry']) AS column_name,
       count(*) AS versions,
       unnest([count(*) - count(customer_id), count(*) - count(customer_name),
               count(*) - count(state), count(*) - count(industry)]) AS null_versions,
       unnest([count(DISTINCT customer_id) FILTER (customer_id ISNULL),
               count(DISTINCT customer_id) FILTER (customer_name ISNULL),
               count(DISTINCT customer_id) FILTER (state ISNULL),
               count(DISTINCT customer_id) FILTER (industry ISNULL)]) AS null_records
FROM customer_history
UNION ALL
SELECT 'policies' AS feed,
       unnest(['policy_id', 'customer_id', 'policy_type', 'effective_date',
               'expiration_date', 'premium']) AS column_name,
       count(*) AS versions,
       unnest([count(*) - count(policy_id), count(*) - count(customer_id),
               count(*) - count(policy_type), count(*) - count(effective_date),
               count(*) - count(expiration_date), count(*) - count(premium)]) AS null_versions,
       unnest([count(DISTINCT policy_id) FILTER (policy_id ISNULL),
               count(DISTINCT policy_id) FILTER (customer_id ISNULL),
               count(DISTINCT policy_id) FILTER (policy_type ISNULL),
               count(DISTINCT policy_id) FILTER (effective_date ISNULL),
               count(DISTINCT policy_id) FILTER (expiration_date ISNULL),
               count(DISTINCT policy_id) FILTER (premium ISNULL)]) AS null_records
FROM policy_history
UNION ALL
SELECT 'claims' AS feed,
       unnest(['claim_id', 'policy_id', 'claim_date', 'claim_amount',
               'claim_status']) AS column_name,
       count(*) AS versions,
       unnest([count(*) - count(claim_id), count(*) - count(policy_id),
               count(*) - count(claim_date), count(*) - count(claim_amount),
               count(*) - count(claim_status)]) AS null_versions,
       unnest([count(DISTINCT claim_id) FILTER (claim_id ISNULL),
               count(DISTINCT claim_id) FILTER (policy_id ISNULL),
               count(DISTINCT claim_id) FILTER (claim_date ISNULL),
               count(DISTINCT claim_id) FILTER (claim_amount ISNULL),
               count(DISTINCT claim_id) FILTER (claim_status ISNULL)]) AS null_records
FROM claim_history
UNION ALL
SELECT 'payments' AS feed,
       unnest(['payment_id', 'policy_id', 'payment_date', 'payment_amount']) AS column_name,
       count(*) AS versions,
       unnest([count(*) - count(payment_id), count(*) - count(policy_id),
               count(*) - count(payment_date), count(*) - count(payment_amount)]) AS null_versions,
       unnest([count(DISTINCT payment_id) FILTER (payment_id ISNULL),
               count(DISTINCT payment_id) FILTER (policy_id ISNULL),
               count(DISTINCT payment_id) FILTER (payment_date ISNULL),
               count(DISTINCT payment_id) FILTER (payment_amount ISNULL)]) AS null_records
FROM payment_history
UNION ALL
SELECT 'endorsements' AS feed,
       unnest(['endorsement_id', 'policy_id', 'endorsement_type',
               'endorsement_date', 'endorsement_amount']) AS column_name,
       count(*) AS versions,
       unnest([count(*) - count(endorsement_id), count(*) - count(policy_id),
               count(*) - count(endorsement_type),
               count(*) - count(endorsement_date),
               count(*) - count(endorsement_amount)]) AS null_versions,
       unnest([count(DISTINCT endorsement_id) FILTER (endorsement_id ISNULL),
               count(DISTINCT endorsement_id) FILTER (policy_id ISNULL),
               count(DISTINCT endorsement_id) FILTER (endorsement_type ISNULL),
               count(DISTINCT endorsement_id) FILTER (endorsement_date ISNULL),
               count(DISTINCT endorsement_id) FILTER (endorsement_amount ISNULL)]) AS null_records
FROM endorsement_history
