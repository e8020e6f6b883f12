-- uses: distinct_casts
SELECT window_tag AS batch_tag, count(*) AS num_casts, count(*) FILTER (is_late) AS num_late,
       num_late / num_casts AS late_share, count(*) FILTER (received_at < ts) AS num_early,
       max(epoch_us(received_at) - epoch_us(ts)) / 1e6 AS max_delay_seconds
FROM distinct_casts
GROUP BY window_tag
