-- uses: cast_rows
SELECT hash, ts, fid, text, parent_hash, parent_url, root_parent_url
FROM cast_rows
WHERE ts >= '2025-01-29 16:00:00' AND ts < '2025-01-29 18:00:00'
