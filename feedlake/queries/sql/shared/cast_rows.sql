SELECT hash, ts, fid,
       nullif(text, '<nil>') AS text,
       nullif(parent_hash, '<nil>') AS parent_hash,
       nullif(parent_url, '<nil>') AS parent_url,
       nullif(root_parent_url, '<nil>') AS root_parent_url,
       received_at,
       time_bucket(INTERVAL 2 HOUR, ts) AS window_start,
       strftime(window_start, '%Y-%m-%d-%H') AS window_tag,
       received_at >= window_start + INTERVAL 165 MINUTE AS is_late
FROM casts
