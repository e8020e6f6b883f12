-- uses: distinct_casts, distinct_reactions
SELECT hash, c.fid, count(*) FILTER (kind = 'like') AS num_likes,
       count(*) FILTER (kind = 'recast') AS num_recasts
FROM distinct_casts c
LEFT JOIN distinct_reactions r ON target_hash = hash AND r.received_at <= r.ts + INTERVAL 24 HOUR
                              AND r.ts >= c.ts AND r.ts < c.ts + INTERVAL 72 HOUR
WHERE c.received_at <= c.ts + INTERVAL 24 HOUR
GROUP BY ALL
