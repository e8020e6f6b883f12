-- uses: typed_features
SELECT * FROM typed_features QUALIFY row_id = max(row_id) OVER (PARTITION BY hash)
