-- uses: run_channel_counts
SELECT id, count_channel, count_category,
       count_casts + (SELECT ifnull(sum(num_casts), 0)::BIGINT FROM run_channel_counts
                      WHERE channel = count_channel) AS count_casts
FROM scheduled_actions
