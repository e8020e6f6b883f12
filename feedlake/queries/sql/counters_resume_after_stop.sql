-- uses: run_channel_counts, typed_features
WITH by_category AS (
    SELECT batch_tag, category, count(DISTINCT hash) AS num_casts
    FROM typed_features
    SEMI JOIN runs USING (batch_tag)
    GROUP BY ALL
),
gains AS (
    SELECT id, num_casts, batch_tag <= '2025-02-01-18' AS before_stop
    FROM scheduled_actions JOIN run_channel_counts ON channel = count_channel
    UNION ALL
    SELECT id, num_casts, batch_tag < '2025-02-01-18'
    FROM scheduled_actions JOIN by_category ON category = count_category
)
SELECT id,
       a.count_casts + ifnull(sum(num_casts) FILTER (before_stop), 0)::BIGINT AS count_at_stop,
       a.count_casts + ifnull(sum(num_casts), 0)::BIGINT AS count_casts
FROM scheduled_actions a
LEFT JOIN gains USING (id)
GROUP BY id, a.count_casts
