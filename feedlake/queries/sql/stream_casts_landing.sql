-- uses: distinct_casts
SELECT hash, ts, fid, text, parent_hash, parent_url, root_parent_url, received_at,
       window_tag AS batch_tag, is_late
FROM distinct_casts
