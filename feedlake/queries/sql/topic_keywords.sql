-- uses: cast_tokens, last_features
WITH counts AS (
    SELECT topic, token, count(DISTINCT hash) AS num_casts,
           sum(num_casts) OVER (PARTITION BY token)::BIGINT AS total_casts
    FROM cast_tokens
    JOIN last_features USING (hash)
    WHERE topic IS NOT NULL
    GROUP BY topic, token
)
SELECT topic, row_number() OVER (PARTITION BY topic ORDER BY score DESC, token)::INT AS rank,
       token, num_casts, total_casts, score
FROM (SELECT *, num_casts * num_casts / total_casts AS score FROM counts)
QUALIFY rank <= 10
