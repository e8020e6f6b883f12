-- uses: feed_records
SELECT hash, ts, fid, username, text, parent_hash, parent_url, root_parent_url, profile_country,
       follower_count, following_count, likes_count, recasts_count, replies_count, batch_tag
FROM feed_records
ANTI JOIN trending_casts USING (hash)
WHERE hash IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY hash ORDER BY batch_tag, provider_rank DESC, response_id DESC, pos DESC)
