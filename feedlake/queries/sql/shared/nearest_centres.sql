-- uses: usable_vectors
SELECT hash, kind, CASE WHEN similarity >= 0.5 THEN centre END AS code, similarity
FROM (
    SELECT hash, kind, code AS centre,
           list_cosine_similarity(embedding::DOUBLE[], weights::DOUBLE[]) AS similarity
    FROM usable_vectors
    JOIN model_vectors ON kind IN ('category', 'topic')
)
QUALIFY row_number() OVER (PARTITION BY hash, kind ORDER BY similarity DESC, centre) = 1
