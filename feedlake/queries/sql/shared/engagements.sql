-- uses: distinct_casts, distinct_reactions
SELECT target_hash, kind, fid, ts FROM distinct_reactions
UNION ALL
SELECT parent_hash, 'reply', fid, ts FROM distinct_casts
