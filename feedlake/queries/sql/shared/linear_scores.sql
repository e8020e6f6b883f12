-- uses: usable_vectors
SELECT hash, name, code, bias + list_dot_product(embedding::DOUBLE[], weights::DOUBLE[]) AS score
FROM usable_vectors
JOIN model_vectors ON kind = 'score'
