SELECT DISTINCT hash, embedding
FROM cast_embeddings
WHERE len(embedding) = 16
  AND len([x FOR x IN embedding IF isfinite(x)]) = 16
  AND len([x FOR x IN embedding IF x <> 0]) > 0
