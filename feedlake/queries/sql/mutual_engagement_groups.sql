-- uses: distinct_casts, distinct_reactions
WITH RECURSIVE reacted AS (
    SELECT r.fid, c.fid AS partner
    FROM distinct_reactions r JOIN distinct_casts c ON hash = target_hash AND r.fid <> c.fid
),
partners AS MATERIALIZED (
    SELECT fid, partner FROM reacted INTERSECT SELECT partner, fid FROM reacted
),
reached AS (
    -- The lowest member of a group is lower than all of its own partners.
    SELECT fid, fid AS origin FROM partners GROUP BY fid HAVING fid < min(partner)
    UNION
    SELECT partner, origin FROM reached JOIN partners USING (fid) WHERE partner > origin
)
SELECT fid, min(origin) AS group_fid, count(*) OVER (PARTITION BY min(origin)) AS group_size,
       (SELECT count(*) FROM partners p WHERE p.fid = reached.fid) AS num_partners
FROM reached
GROUP BY fid
