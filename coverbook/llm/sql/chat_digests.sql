-- What reading back each formatted conversation must give.
WITH turns AS (
    SELECT conv_id, coalesce(role, '') AS role, coalesce(text, '') AS text,
           row_number() OVER (ORDER BY c.turn NULLS LAST, c.role NULLS LAST, c.text NULLS LAST) AS place
    FROM conversations c
), joined AS (
    SELECT conv_id, count(*) AS n_turns,
           string_agg(role || chr(10) || text || chr(10), '' ORDER BY place) AS transcript,
           string_agg(if(role = 'assistant', text, ''), '' ORDER BY place) AS trained
    FROM turns GROUP BY conv_id
)
SELECT conv_id, n_turns, sha256(transcript) AS turns_sha256,
       length(trained) AS loss_chars, sha256(trained) AS loss_sha256
FROM joined
