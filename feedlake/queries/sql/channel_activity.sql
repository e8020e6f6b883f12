-- uses: runs, distinct_casts
SELECT batch_tag, parent_url, count(*) AS num_casts
FROM runs
JOIN distinct_casts ON ts >= run_hour AND ts < run_hour + INTERVAL 2 HOUR
WHERE parent_url IS NOT NULL
GROUP BY ALL
