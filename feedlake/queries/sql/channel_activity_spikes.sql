-- uses: distinct_casts
WITH counts AS (
    SELECT id AS channel, window_start, count(*) AS num_casts
    FROM distinct_casts JOIN channels ON url = parent_url
    GROUP BY ALL
)
SELECT c.*, ifnull(sum(p.num_casts), 0)::BIGINT AS prior_casts,
       12 * c.num_casts / nullif(prior_casts, 0) AS ratio,
       c.num_casts >= 5 AND 4 * c.num_casts >= prior_casts AS is_spike
FROM counts c
LEFT JOIN counts p ON p.channel = c.channel AND p.window_start < c.window_start
                  AND p.window_start >= c.window_start - INTERVAL 24 HOUR
GROUP BY c.channel, c.window_start, c.num_casts
