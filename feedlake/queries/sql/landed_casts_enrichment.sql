-- uses: cast_rows
WITH first_starts AS (
    SELECT date_trunc('hour', logical_date) AS run_hour, min(started_at) AS started_at
    FROM job_runs
    GROUP BY ALL
),
due AS (
    SELECT DISTINCT strftime(run_hour, '%Y-%m-%d-%H') AS batch_tag, hash, fid, text,
           received_at < started_at
               AND count_if(received_at < started_at) OVER (PARTITION BY run_hour) >= 1000
               AS published
    FROM first_starts
    JOIN cast_rows ON ts >= run_hour AND ts < run_hour + INTERVAL 2 HOUR
),
embedded AS (
    SELECT hash,
           [len([r FOR r IN residues IF r = i]) - len([r FOR r IN residues IF r = i + 16])
            FOR i IN range(16)]::DOUBLE[] AS embedding
    FROM (
        SELECT DISTINCT hash,
               [unicode(c) % 32 FOR c IN regexp_extract_all(ifnull(text, ''), '(?s).')] AS residues
        FROM due
        WHERE published
    )
),
winners AS (
    SELECT hash, kind, code, name,
           list_dot_product(embedding, weights::DOUBLE[]) AS dot,
           list_dot_product(embedding, embedding)
               * list_dot_product(weights::DOUBLE[], weights::DOUBLE[]) AS squares,
           if(kind = 'score', bias + dot, dot / sqrt(nullif(squares, 0))) AS value
    FROM embedded, model_vectors
    QUALIFY row_number() OVER (PARTITION BY hash, kind ORDER BY round(value, 12) DESC, code) = 1
)
SELECT batch_tag, d.hash, fid, published, embedding::FLOAT[] AS embedding,
       k.code AS category, t.code AS topic, s.name AS top_score
FROM due d
LEFT JOIN embedded e ON e.hash = d.hash AND published
LEFT JOIN winners k ON k.hash = e.hash AND k.kind = 'category' AND k.value >= 0.5
LEFT JOIN winners t ON t.hash = e.hash AND t.kind = 'topic' AND t.value >= 0.5
LEFT JOIN winners s ON s.hash = e.hash AND s.kind = 'score'
