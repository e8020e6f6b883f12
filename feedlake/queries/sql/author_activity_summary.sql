-- uses: distinct_casts, distinct_reactions
SELECT fid, count(*) AS num_casts, count(parent_hash) AS num_replies,
       count(DISTINCT ts::DATE) AS active_days, max(ts) AS last_ts,
       (SELECT id FROM distinct_casts own JOIN channels ON url = own.root_parent_url
        WHERE own.fid = a.fid GROUP BY id ORDER BY count(*) DESC, id LIMIT 1) AS top_channel,
       (SELECT count(*) FROM distinct_casts own JOIN distinct_reactions ON target_hash = own.hash
        WHERE own.fid = a.fid) AS reactions_received,
       (SELECT count(*) FROM distinct_reactions r WHERE r.fid = a.fid) AS reactions_given,
       fid IN (SELECT fid FROM profiles) AS has_profile
FROM distinct_casts a
GROUP BY fid
