WITH files AS (
    SELECT file_name, if(json_valid(body) AND ltrim(body, E' \t\r\n')[1] = '[', body, NULL) AS body
    FROM json_files
),
elements AS (
    SELECT file_name, unnest(json_extract(body, '$[*]')) AS element,
           generate_subscripts(json_extract(body, '$[*]'), 1)::INTEGER AS position
    FROM files
),
fields AS (
    SELECT *, [
        nullif(nullif(x, ''), 'NULL')
        FOR x IN json_extract_string(element, [
            '$.endorsement_id', '$.policy_id', '$.endorsement_date', '$.endorsement_amount'
        ])
    ] AS f
    FROM elements
)
SELECT file_name, position, CASE
    WHEN json_type(element) IS DISTINCT FROM 'OBJECT' THEN 'shape'
    WHEN f[1] NOTNULL
     AND (NOT regexp_full_match(f[1], '[+-]?[0-9]+') OR try_cast(f[1] AS BIGINT) ISNULL)
        THEN 'endorsement_id'
    WHEN f[2] NOTNULL
     AND (NOT regexp_full_match(f[2], '[+-]?[0-9]+') OR try_cast(f[2] AS BIGINT) ISNULL)
        THEN 'policy_id'
    WHEN f[3] NOTNULL
     AND (NOT regexp_full_match(f[3], '[0-9]{4}-[0-9]{2}-[0-9]{2}') OR f[3] < '0001'
          OR try_cast(f[3] AS DATE) ISNULL)
        THEN 'endorsement_date'
    WHEN f[4] NOTNULL
     AND (NOT regexp_full_match(f[4], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
          OR try_cast(f[4] AS DECIMAL(8, 2)) ISNULL)
        THEN 'endorsement_amount'
    END AS reason
FROM fields
WHERE reason IS NOT NULL
UNION ALL
SELECT file_name, NULL, 'file' FROM files WHERE body IS NULL
