-- uses: engagements
WITH RECURSIVE edges AS MATERIALIZED (
    SELECT DISTINCT c.fid AS author, e.fid AS engager
    FROM engagements e JOIN distinct_casts c ON hash = target_hash
),
reached (fid, hops, via_fid) USING KEY (fid) AS (
    SELECT DISTINCT fid, 0, NULL::BIGINT FROM bot_casts
    UNION ALL
    SELECT engager, min(hops) + 1, min(author)
    FROM reached JOIN edges ON author = fid
    WHERE engager NOT IN (SELECT fid FROM recurring.reached)
    GROUP BY engager
)
SELECT * FROM reached
