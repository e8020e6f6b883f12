-- uses: feature_files
SELECT batch_tag, num_rows, valid,
       count(*) FILTER (valid) AS num_published,
       count(category) FILTER (valid) AS num_categorised,
       count(DISTINCT fid) FILTER (valid) AS num_authors
FROM feature_files
JOIN typed_features USING (batch_tag)
GROUP BY ALL
