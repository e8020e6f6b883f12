-- uses: feature_files
SELECT * FROM feature_files
