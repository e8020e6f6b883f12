-- uses: distinct_reactions
WITH counted AS (
    SELECT target_hash,
           time_bucket(INTERVAL 15 MINUTE, ts) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM distinct_reactions
    WHERE target_hash IS NOT NULL AND received_at <= ts + INTERVAL 45 MINUTE
)
SELECT window_start,
       row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, target_hash)::INT
           AS rank,
       target_hash, count(*) AS num_reactions
FROM counted
GROUP BY window_start, target_hash
QUALIFY rank <= 10
