-- uses: runs, engagements
WITH due AS (
    SELECT hash, max(run_hour) AS cutoff
    FROM distinct_casts
    JOIN runs ON ts >= run_hour - INTERVAL 74 HOUR AND ts < run_hour - INTERVAL 72 HOUR
    WHERE fid IN (SELECT fid FROM bot_casts)
    GROUP BY hash
)
SELECT id, b.fid, cast_hash,
       count(*) FILTER (kind = 'reply') AS num_replies,
       count(*) FILTER (kind = 'like') AS num_likes,
       count(*) FILTER (kind = 'recast') AS num_recasts
FROM bot_casts b
JOIN due ON hash = cast_hash
LEFT JOIN engagements ON target_hash = hash AND ts < cutoff
GROUP BY ALL
UNION ALL BY NAME
SELECT * FROM bot_casts ANTI JOIN due ON hash = cast_hash
