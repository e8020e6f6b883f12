-- uses: feature_files
SELECT row_id, batch_tag, hash, fid, lang, category, topic
FROM typed_features
WHERE batch_tag IN (SELECT batch_tag FROM feature_files WHERE valid)
