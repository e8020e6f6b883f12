-- uses: feed_records
SELECT batch_tag, hash, provider, response_id, pos, fid, likes_count, recasts_count, replies_count,
       count(*) OVER (PARTITION BY batch_tag, hash) AS num_copies
FROM feed_records
WHERE hash IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY batch_tag, hash ORDER BY provider_rank DESC, response_id DESC, pos DESC)
