-- uses: rooted_casts, distinct_reactions
WITH RECURSIVE below AS (
    SELECT hash AS top, hash, 0 AS links FROM rooted_casts
    UNION ALL
    SELECT top, reply.hash, links + 1
    FROM below JOIN distinct_casts reply ON reply.parent_hash = below.hash
),
reacted AS (
    SELECT target_hash AS hash, count(*) AS earned FROM distinct_reactions GROUP BY ALL
)
SELECT top AS hash, count(*) FILTER (links = 1) AS num_replies, count(*) - 1 AS num_descendants,
       max(links) AS height, max(ts) FILTER (links > 0) AS last_ts,
       ifnull(sum(earned), 0)::BIGINT AS total_reactions
FROM below
JOIN distinct_casts USING (hash)
LEFT JOIN reacted USING (hash)
GROUP BY top
HAVING count(*) > 1
