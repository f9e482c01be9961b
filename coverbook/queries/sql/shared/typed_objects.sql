-- The objects whose five fields can all be typed.
object_fields AS (
    SELECT loaded_at, [
        nullif(nullif(x, ''), 'NULL')
        FOR x IN json_extract_string(object, [
            '$.endorsement_id', '$.policy_id', '$.endorsement_type', '$.endorsement_date',
            '$.endorsement_amount'
        ])
    ] AS f
    FROM (SELECT loaded_at, if(json_valid(variant_col), variant_col, NULL) AS object FROM objects)
    WHERE json_type(object) = 'OBJECT'
),
typed_objects AS (
    SELECT if(regexp_full_match(f[1], '[+-]?[0-9]+'), try_cast(f[1] AS BIGINT), NULL)
               AS endorsement_id,
           if(regexp_full_match(f[2], '[+-]?[0-9]+'), try_cast(f[2] AS BIGINT), NULL) AS policy_id,
           f[3] AS endorsement_type,
           if(regexp_full_match(f[4], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND f[4] >= '0001',
              try_cast(f[4] AS DATE), NULL) AS endorsement_date,
           if(regexp_full_match(f[5], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)'),
              try_cast(f[5] AS DECIMAL(8, 2)), NULL) AS endorsement_amount,
           loaded_at
    FROM object_fields
    WHERE (f[1] ISNULL OR endorsement_id NOTNULL) AND (f[2] ISNULL OR policy_id NOTNULL)
      AND (f[4] ISNULL OR endorsement_date NOTNULL) AND (f[5] ISNULL OR endorsement_amount NOTNULL)
)
