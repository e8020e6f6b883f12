-- uses: feed_records
SELECT regexp_replace(lower(regexp_extract(embed_url, '(?i)^https?://([^/:?#]*)', 1)), '^www\.', '')
           AS host,
       count(DISTINCT hash) AS num_casts, count(DISTINCT fid) AS num_authors,
       min(batch_tag) AS first_tag, max(batch_tag) AS last_tag
FROM feed_records
WHERE hash IS NOT NULL AND host <> ''
GROUP BY host
