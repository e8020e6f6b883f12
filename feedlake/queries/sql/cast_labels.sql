-- uses: distinct_casts, last_features
SELECT * FROM (
    SELECT hash,
           unnest([
               CASE WHEN parent_hash IS NOT NULL THEN 'reply' END,
               CASE WHEN root_parent_url IN (SELECT url FROM channels) THEN 'in_channel' END,
               CASE WHEN contains(text, '?') THEN 'question' END,
               CASE WHEN regexp_matches(text, 'https?://') THEN 'link' END,
               CASE WHEN length(text) > 320 THEN 'long' END,
               CASE WHEN category IS NULL THEN 'uncategorised' END
           ]) AS label,
           window_tag AS batch_tag
    FROM distinct_casts
    LEFT JOIN last_features USING (hash)
)
WHERE label IS NOT NULL
