-- uses: distinct_casts, new_trending
WITH RECURSIVE hours AS (
    SELECT batch_tag, row_number() OVER (ORDER BY batch_tag) AS turn,
           strptime(batch_tag, '%Y-%m-%d-%H') + INTERVAL 30 MINUTE AS held_at
    FROM feed_responses
    GROUP BY batch_tag
),
standings AS (
    SELECT turn, fid, count(*) AS num_casts
    FROM hours
    JOIN distinct_casts ON ts < held_at
    WHERE fid NOT IN (SELECT fid FROM profiles UNION SELECT fid FROM bot_casts)
    GROUP BY ALL
),
queues AS MATERIALIZED (
    SELECT turn, ifnull(list(fid ORDER BY num_casts DESC, fid) FILTER (num_casts > 0), []) AS queue
    FROM hours
    LEFT JOIN standings USING (turn)
    GROUP BY turn
),
turns (turn, earlier, chosen) AS (
    SELECT 0::BIGINT, []::BIGINT[], []::BIGINT[]
    UNION ALL
    SELECT q.turn, earlier || chosen,
           ([fid FOR fid IN queue IF NOT list_contains(earlier || chosen, fid)])[:5]
    FROM turns t
    JOIN queues q ON q.turn = t.turn + 1
)
SELECT batch_tag, list_position(chosen, fid)::INT AS rank, fid, num_casts,
       (SELECT count(*) FROM new_trending n WHERE n.batch_tag = hours.batch_tag) AS num_inserted
FROM (SELECT turn, chosen, unnest(chosen) AS fid FROM turns)
JOIN standings USING (turn, fid)
JOIN hours USING (turn)
