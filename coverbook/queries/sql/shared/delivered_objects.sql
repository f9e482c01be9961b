-- The elements of the complete arrays in the newest JSON delivery.
objects AS (
    SELECT unnest(json_extract(if(json_valid(body), body, '[]'), '$[*]'))::VARCHAR AS variant_col,
           delivered_at AS loaded_at
    FROM json_files
    WHERE delivered_at = (SELECT max(delivered_at) FROM json_files)
)
