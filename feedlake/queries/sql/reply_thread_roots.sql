-- uses: rooted_casts
SELECT hash, root_hash, root_fid, depth, is_orphan
FROM distinct_casts
LEFT JOIN rooted_casts USING (hash)
