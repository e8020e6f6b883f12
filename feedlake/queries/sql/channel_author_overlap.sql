-- uses: distinct_casts
WITH members AS (
    SELECT id, fid, count(*) OVER (PARTITION BY id) AS size
    FROM distinct_casts JOIN channels ON url = parent_url
    GROUP BY id, fid
),
pairs AS (
    SELECT a.id AS channel, b.id AS other_channel, count(*) AS num_shared,
           count(*) / (a.size + b.size - count(*)) AS jaccard
    FROM members a JOIN members b ON a.fid = b.fid AND a.id <> b.id
    GROUP BY a.id, b.id, a.size, b.size
)
SELECT channel,
       row_number() OVER (PARTITION BY channel ORDER BY jaccard DESC, other_channel)::INT AS rank,
       other_channel, num_shared, jaccard
FROM pairs
QUALIFY rank <= 5
