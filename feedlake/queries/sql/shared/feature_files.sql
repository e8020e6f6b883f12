-- uses: typed_features
SELECT batch_tag,
       count(*) AS num_rows,
       count(*) FILTER (fid IS NULL) AS bad_fid,
       count(*) FILTER (fid IS NOT NULL AND regexp_matches(fid_cell, '\..*[1-9]')) AS cut_fid,
       count(*) FILTER (wrong_category) AS bad_category,
       count(*) FILTER (wrong_topic) AS bad_topic,
       min(row_id) FILTER (fid IS NULL OR wrong_category OR wrong_topic) AS first_bad_row_id,
       first_bad_row_id IS NULL AS valid
FROM (
    SELECT *,
           category_cell <> '' AND category IS NULL AS wrong_category,
           topic_cell <> '' AND topic IS NULL AS wrong_topic
    FROM typed_features
)
GROUP BY batch_tag
