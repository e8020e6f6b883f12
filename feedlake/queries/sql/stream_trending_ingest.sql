-- uses: new_trending
SELECT hash, batch_tag, ts, fid, username, likes_count, recasts_count, replies_count
FROM (FROM new_trending UNION ALL BY NAME FROM trending_casts)
WHERE hash IS NOT NULL
