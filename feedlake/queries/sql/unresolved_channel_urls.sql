-- uses: distinct_casts
SELECT parent_url AS url, count(*) AS num_casts, count(DISTINCT fid) AS num_authors,
       min(ts) AS first_ts, max(ts) AS last_ts,
       (SELECT min(id) FROM channels ch
        WHERE rtrim(lower(ch.url), '/ ') = rtrim(lower(parent_url), '/ ')) AS likely_channel
FROM distinct_casts
ANTI JOIN channels ON channels.url = parent_url
WHERE parent_url IS NOT NULL
GROUP BY parent_url
