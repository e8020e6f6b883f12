-- uses: distinct_casts
WITH RECURSIVE thread AS (
    SELECT hash, hash AS root_hash, fid AS root_fid, 0 AS depth,
           parent_hash IS NOT NULL AS is_orphan
    FROM distinct_casts
    WHERE parent_hash IS NULL OR parent_hash NOT IN (SELECT hash FROM casts)
    UNION ALL
    SELECT reply.hash, root_hash, root_fid, depth + 1, is_orphan
    FROM thread
    JOIN distinct_casts reply ON reply.parent_hash = thread.hash
)
SELECT * FROM thread
