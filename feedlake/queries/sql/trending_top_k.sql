-- uses: feed_records
SELECT batch_tag, provider,
       row_number() OVER (PARTITION BY batch_tag, provider ORDER BY score DESC, hash)::INT AS rank,
       hash, fid, score
FROM (
    SELECT *, ifnull(likes_count, 0) + ifnull(recasts_count, 0) + ifnull(replies_count, 0) AS score
    FROM feed_records
    WHERE hash IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY batch_tag, provider, hash ORDER BY response_id DESC, pos DESC)
)
QUALIFY rank <= 10
