-- uses: distinct_casts, nearest_centres, linear_scores
SELECT c.hash, ts, fid, window_tag AS batch_tag,
       k.code AS category, k.similarity AS category_similarity,
       t.code AS topic, t.similarity AS topic_similarity,
       (SELECT first(name ORDER BY score DESC, s.code) FROM linear_scores s
        WHERE s.hash = c.hash) AS top_score
FROM distinct_casts c
LEFT JOIN nearest_centres k ON k.hash = c.hash AND k.kind = 'category'
LEFT JOIN nearest_centres t ON t.hash = c.hash AND t.kind = 'topic'
