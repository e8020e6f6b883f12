-- uses: distinct_casts, typed_features
WITH by_channel AS (
    SELECT window_tag AS tag, id AS channel, count(*) AS gain
    FROM distinct_casts JOIN channels ON url = parent_url
    GROUP BY ALL
),
by_category AS (
    SELECT batch_tag AS tag, category, count(DISTINCT hash) AS gain FROM typed_features GROUP BY ALL
),
counters AS (
    SELECT id, tag, count_casts + sum(gain) OVER (PARTITION BY id ORDER BY tag) AS counter
    FROM (
        SELECT a.*, tag, gain FROM scheduled_actions a JOIN by_channel ON channel = count_channel
        UNION ALL
        SELECT a.*, tag, gain FROM scheduled_actions a JOIN by_category ON category = count_category
    )
)
SELECT a.id, min(tag) AS crossed_tag, arg_min(counter, tag)::BIGINT AS count_at_crossing
FROM scheduled_actions a
LEFT JOIN counters c ON c.id = a.id AND counter >= 100
GROUP BY a.id
