-- uses: cast_tokens
WITH stop_words (code, words) AS (
    VALUES ('de', ['der', 'die', 'und', 'ist', 'das']),
           ('en', ['the', 'and', 'is', 'of', 'to']),
           ('es', ['el', 'los', 'que', 'y', 'es']),
           ('fr', ['le', 'les', 'et', 'est', 'une'])
),
winners AS (
    SELECT hash, code, count(*) AS found
    FROM cast_tokens
    JOIN stop_words ON list_contains(words, token)
    GROUP BY hash, code
    QUALIFY row_number() OVER (PARTITION BY hash ORDER BY found DESC, code) = 1
)
SELECT hash, ifnull(code, 'und') AS lang, ifnull(found, 0)::INT AS hits
FROM distinct_casts
LEFT JOIN winners USING (hash)
