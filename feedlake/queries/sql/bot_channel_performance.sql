-- uses: distinct_casts, distinct_reactions
WITH per_cast AS (
    SELECT root_parent_url, fid IN (SELECT fid FROM bot_casts) AS by_bot,
           (SELECT count(*) FROM distinct_reactions r
            WHERE target_hash = hash AND r.ts < c.ts + INTERVAL 72 HOUR) AS earned
    FROM distinct_casts c
)
SELECT id AS channel, count(*) FILTER (by_bot) AS num_bot_casts,
       count(*) FILTER (NOT by_bot) AS num_other_casts,
       avg(earned) FILTER (by_bot) AS bot_mean, avg(earned) FILTER (NOT by_bot) AS other_mean,
       bot_mean / nullif(other_mean, 0) AS lift
FROM per_cast
JOIN channels ON url = root_parent_url
GROUP BY id
HAVING num_bot_casts > 0
