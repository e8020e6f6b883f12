-- uses: engagements
SELECT hash,
       ifnull(likes_count, 0) + ifnull(recasts_count, 0) + ifnull(replies_count, 0) AS stored_total,
       count(*) FILTER (kind = 'like') AS num_likes,
       count(*) FILTER (kind = 'recast') AS num_recasts,
       count(*) FILTER (kind = 'reply') AS num_replies,
       count(kind) - stored_total AS growth
FROM trending_casts
LEFT JOIN engagements ON target_hash = hash
WHERE hash IN (SELECT hash FROM casts)
GROUP BY hash, stored_total
