WITH counts AS (
    SELECT lower(trim(agent_type, ' ')) AS word, count(*) AS n
    FROM (SELECT agent_type FROM raw_agent_events UNION ALL SELECT agent_type FROM raw_agent_loc)
    WHERE word <> ''
    GROUP BY ALL
), pairs AS (
    -- levenshtein counts bytes here, so each code point of a pair is first given a byte of its own.
    SELECT a.word AS agent_type, b.word AS suggestion, a.n AS raw_rows, b.n AS suggestion_rows,
           list_distinct(regexp_extract_all(a.word || b.word, '(?s).')) AS letters,
           [array_to_string([chr(list_position(letters, letter))
                             FOR letter IN regexp_extract_all(text, '(?s).')], '')
            FOR text IN [a.word, b.word]] AS recoded
    FROM counts a JOIN counts b ON b.n > a.n
)
SELECT agent_type, suggestion, levenshtein(recoded[1], recoded[2])::INT AS distance, raw_rows,
       suggestion_rows, agent_type = 'transfomration' AS already_fixed
FROM pairs
WHERE distance <= 2
QUALIFY row_number() OVER (PARTITION BY agent_type
                           ORDER BY suggestion_rows DESC, distance, suggestion) = 1
