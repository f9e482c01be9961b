-- Each CSV line but the headers: its fields, those as ids, days and amounts, and why it is bad.
csv_fields AS (
    SELECT *, if(
        regexp_full_match(line || ',', '(("([^"]|"")*"|[^",][^,]*|),)+'),
        [
            nullif(nullif(if(cell[1] = '"', replace(cell[2:-2], '""', '"'), cell), ''), 'NULL')
            FOR cell IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1)
        ],
        []
    ) AS f
    FROM csv_lines
    WHERE line_no <> 1 AND feed IN ('customers', 'policies', 'claims', 'payments')
),
csv_values AS (
    SELECT *,
           [if(regexp_full_match(x, '[+-]?[0-9]+'), try_cast(x AS BIGINT), NULL) FOR x IN f] AS id,
           [if(regexp_full_match(x, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND x >= '0001',
               try_cast(x AS DATE), NULL) FOR x IN f] AS day,
           [if(regexp_full_match(x, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)'),
               try_cast(x AS DECIMAL(12, 2)), NULL) FOR x IN f] AS large,
           [try_cast(x AS DECIMAL(8, 2)) FOR x IN large] AS small
    FROM csv_fields
),
csv_records AS (
    SELECT *, CASE feed
        WHEN 'customers' THEN CASE
            WHEN len(f) <> 4 THEN 'shape'
            WHEN f[1] NOTNULL AND id[1] ISNULL THEN 'customer_id'
            WHEN length(f[3]) > 2 THEN 'state' END
        WHEN 'policies' THEN CASE
            WHEN len(f) <> 6 THEN 'shape'
            WHEN f[1] NOTNULL AND id[1] ISNULL THEN 'policy_id'
            WHEN f[2] NOTNULL AND id[2] ISNULL THEN 'customer_id'
            WHEN f[4] NOTNULL AND day[4] ISNULL THEN 'effective_date'
            WHEN f[5] NOTNULL AND day[5] ISNULL THEN 'expiration_date'
            WHEN f[6] NOTNULL AND small[6] ISNULL THEN 'premium' END
        WHEN 'claims' THEN CASE
            WHEN len(f) <> 5 THEN 'shape'
            WHEN f[1] NOTNULL AND id[1] ISNULL THEN 'claim_id'
            WHEN f[2] NOTNULL AND id[2] ISNULL THEN 'policy_id'
            WHEN f[3] NOTNULL AND day[3] ISNULL THEN 'claim_date'
            WHEN f[4] NOTNULL AND large[4] ISNULL THEN 'claim_amount' END
        WHEN 'payments' THEN CASE
            WHEN len(f) <> 4 THEN 'shape'
            WHEN f[1] NOTNULL AND id[1] ISNULL THEN 'payment_id'
            WHEN f[2] NOTNULL AND id[2] ISNULL THEN 'policy_id'
            WHEN f[3] NOTNULL AND day[3] ISNULL THEN 'payment_date'
            WHEN f[4] NOTNULL AND small[4] ISNULL THEN 'payment_amount' END
        END AS reason
    FROM csv_values
),
newest_records AS (
    SELECT * FROM csv_records AS r
    WHERE reason IS NULL
      AND delivered_at = (SELECT max(delivered_at) FROM csv_lines WHERE feed = r.feed)
)
