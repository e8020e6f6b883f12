-- uses: distinct_casts, last_features
SELECT CASE grouping(category, topic) WHEN 0 THEN 'topic' WHEN 1 THEN 'category' ELSE 'day' END
           AS level,
       day, category, topic, count(*) AS num_casts, count(DISTINCT fid) AS num_authors
FROM (
    SELECT ts::DATE AS day, c.fid, ifnull(category, -1) AS category, ifnull(topic, -1) AS topic
    FROM distinct_casts c
    LEFT JOIN last_features USING (hash)
)
GROUP BY day, ROLLUP (category, topic)
