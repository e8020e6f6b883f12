-- uses: feature_files
SELECT batch_tag, category, count(DISTINCT hash) AS num_casts
FROM typed_features
WHERE batch_tag IN (SELECT batch_tag FROM feature_files WHERE valid)
GROUP BY ALL
