-- uses: distinct_casts, usable_vectors, last_features
SELECT hash, ts, c.fid, (SELECT min(id) FROM channels WHERE url = root_parent_url) AS channel,
       embedding, lang, category, topic, row_id IS NOT NULL AS has_features
FROM distinct_casts c
LEFT JOIN usable_vectors USING (hash)
LEFT JOIN last_features USING (hash)
