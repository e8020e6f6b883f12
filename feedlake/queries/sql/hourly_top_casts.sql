-- uses: engagements
SELECT date_trunc('hour', e.ts) AS hour_start,
       row_number() OVER (PARTITION BY hour_start ORDER BY count(*) DESC, hash)::INT AS rank,
       hash, c.fid, count(*) AS score, count(DISTINCT e.fid) AS num_users
FROM engagements e
JOIN distinct_casts c ON hash = target_hash
GROUP BY hour_start, hash, c.fid
QUALIFY rank <= 10
