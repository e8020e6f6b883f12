-- uses: distinct_casts
SELECT window_start, window_start + INTERVAL 2 HOUR AS window_end, parent_url AS channel_url,
       count(*) AS num_casts
FROM distinct_casts
WHERE parent_url IS NOT NULL AND NOT is_late
GROUP BY ALL
