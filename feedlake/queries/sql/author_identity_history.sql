-- uses: feed_records
WITH states AS (
    SELECT fid, batch_tag, username, profile_country
    FROM feed_records
    WHERE fid IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY fid, batch_tag ORDER BY provider_rank DESC, response_id DESC, pos DESC)
),
islands AS (
    SELECT *, row_number() OVER (PARTITION BY fid ORDER BY batch_tag)
            - row_number() OVER (PARTITION BY fid, username, profile_country ORDER BY batch_tag)
              AS island
    FROM states
)
SELECT fid, min(batch_tag) AS from_tag,
       lead(min(batch_tag)) OVER (PARTITION BY fid ORDER BY min(batch_tag)) AS to_tag,
       username, profile_country, count(*) AS num_runs
FROM islands
GROUP BY fid, username, profile_country, island
