-- uses: distinct_casts
SELECT fid, row_number() OVER (ORDER BY count(*) DESC, fid)::INT AS rank,
       count(*) AS num_casts, max(ts) AS last_ts
FROM distinct_casts
WHERE fid NOT IN (SELECT fid FROM profiles UNION SELECT fid FROM bot_casts)
GROUP BY fid
QUALIFY rank <= 5
