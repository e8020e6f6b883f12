-- uses: typed_features, runs
SELECT batch_tag, category, started_at AS counted_at, count(DISTINCT hash) AS num_casts
FROM typed_features
LEFT JOIN runs USING (batch_tag)
GROUP BY ALL
