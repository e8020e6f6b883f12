-- uses: cast_rows
SELECT window_tag AS batch_tag, hash, ts, fid, nullif(text, '') AS text,
       nullif(parent_hash, '') AS parent_hash, nullif(parent_url, '') AS parent_url,
       nullif(root_parent_url, '') AS root_parent_url, received_at
FROM cast_rows
