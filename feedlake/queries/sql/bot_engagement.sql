-- uses: runs, engagements
WITH due AS (
    SELECT batch_tag, hash, run_hour - INTERVAL 74 HOUR AS ts_from,
           run_hour - INTERVAL 72 HOUR AS ts_to, run_hour AS ts_limit
    FROM distinct_casts
    JOIN runs ON ts >= run_hour - INTERVAL 74 HOUR AND ts < run_hour - INTERVAL 72 HOUR
    WHERE fid IN (SELECT fid FROM bot_casts)
)
SELECT batch_tag, hash,
       count(*) FILTER (kind = 'reply') AS num_replies,
       count(*) FILTER (kind = 'like') AS num_likes,
       count(*) FILTER (kind = 'recast') AS num_recasts,
       ts_from, ts_to, ts_limit
FROM due
LEFT JOIN engagements ON target_hash = hash AND ts < ts_limit
GROUP BY ALL
