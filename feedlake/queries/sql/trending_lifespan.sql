-- uses: feed_records
WITH shown AS (
    SELECT *, epoch(strptime(batch_tag, '%Y-%m-%d-%H')) / 3600
              - dense_rank() OVER (PARTITION BY hash ORDER BY batch_tag) AS island
    FROM feed_records
    WHERE hash IS NOT NULL
)
SELECT hash, min(batch_tag) AS first_tag, max(batch_tag) AS last_tag,
       count(DISTINCT batch_tag) AS num_runs, count(DISTINCT provider) AS num_providers,
       max(streak) AS longest_streak, max(likes_count) AS max_likes
FROM (SELECT *, count(DISTINCT batch_tag) OVER (PARTITION BY hash, island) AS streak FROM shown)
GROUP BY hash
