-- uses: engagements
SELECT c.*,
       count(*) FILTER (ts < ts_limit AND kind = 'reply') AS num_replies,
       count(*) FILTER (ts < ts_limit AND kind = 'like') AS num_likes,
       count(*) FILTER (ts < ts_limit AND kind = 'recast') AS num_recasts,
       count(*) FILTER (ts >= ts_limit) AS num_after
FROM (SELECT hash, fid, window_start + INTERVAL 74 HOUR AS ts_limit FROM distinct_casts) c
LEFT JOIN engagements ON target_hash = hash
GROUP BY ALL
