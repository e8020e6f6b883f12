-- uses: distinct_casts
SELECT window_tag AS batch_tag, id AS channel,
       nullif(count(*) FILTER (NOT is_late), 0) AS num_before, count(*) AS num_casts,
       CASE WHEN num_before IS NULL THEN 'inserted'
            WHEN num_casts > num_before THEN 'updated' ELSE 'kept' END AS change
FROM distinct_casts
JOIN channels ON url = parent_url
GROUP BY window_tag, id
