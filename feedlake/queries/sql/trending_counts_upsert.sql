-- uses: feed_records
WITH latest AS (
    SELECT * FROM feed_records
    WHERE hash IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY hash ORDER BY batch_tag DESC, provider_rank DESC, response_id DESC, pos DESC)
)
SELECT hash, 'updated' AS change, t.ts, t.fid, t.username,
       l.likes_count, l.recasts_count, l.replies_count
FROM trending_casts t JOIN latest l USING (hash)
UNION ALL
SELECT hash, 'inserted', ts, fid, username, likes_count, recasts_count, replies_count
FROM latest ANTI JOIN trending_casts USING (hash)
UNION ALL
SELECT hash, 'kept', ts, fid, username, likes_count, recasts_count, replies_count
FROM trending_casts ANTI JOIN latest USING (hash)
WHERE hash IS NOT NULL
