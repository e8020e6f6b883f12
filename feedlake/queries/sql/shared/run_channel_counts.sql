-- uses: runs, distinct_casts
SELECT r.batch_tag, ch.id AS channel, r.started_at AS counted_at, count(*) AS num_casts
FROM runs r
JOIN distinct_casts c ON c.ts >= r.run_hour AND c.ts < r.run_hour + INTERVAL 2 HOUR
JOIN channels ch ON ch.url = c.parent_url
GROUP BY ALL
