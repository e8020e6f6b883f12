-- uses: distinct_casts, distinct_reactions, nearest_centres
WITH windows AS (
    SELECT window_tag AS batch_tag, window_start AS run_hour, count(*) AS num_rows,
           count(*) >= 1000 AS passed
    FROM cast_rows
    GROUP BY ALL
),
published AS (
    SELECT batch_tag AS tag, hash, parent_url
    FROM windows JOIN distinct_casts ON window_tag = batch_tag AND passed
),
due AS (
    SELECT batch_tag AS tag, run_hour AS cutoff, hash
    FROM windows JOIN distinct_casts ON window_start = run_hour - INTERVAL 74 HOUR AND passed
    WHERE fid IN (SELECT fid FROM bot_casts)
)
SELECT batch_tag, num_rows, passed,
       (SELECT count(*) FROM published WHERE tag = batch_tag) AS num_published,
       (SELECT count(code) FROM published JOIN nearest_centres USING (hash)
        WHERE tag = batch_tag AND kind = 'category') AS num_categorised,
       (SELECT count(*) FROM published JOIN channels ON url = parent_url
        WHERE tag = batch_tag) AS channel_total,
       (SELECT count(*) FROM due WHERE tag = batch_tag) AS num_bot_casts,
       (SELECT count(*) FROM due JOIN distinct_reactions ON target_hash = hash AND ts < cutoff
        WHERE tag = batch_tag AND kind = 'like') AS bot_likes
FROM windows
