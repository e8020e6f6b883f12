-- uses: feed_records
WITH quotes AS (
    SELECT *, count(DISTINCT hash) OVER (PARTITION BY embed_fid, embed_hash) AS times_quoted
    FROM feed_records
    WHERE hash IS NOT NULL AND embed_fid IS NOT NULL
)
SELECT embed_fid, count(DISTINCT hash) AS num_quotes, count(DISTINCT fid) AS num_quoters,
       count(DISTINCT embed_hash) AS num_quoted_casts,
       any_value(embed_hash ORDER BY times_quoted DESC, embed_hash) AS top_hash
FROM quotes
GROUP BY embed_fid
