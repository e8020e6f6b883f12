-- uses: runs, distinct_casts, typed_features
WITH tags AS (
    SELECT batch_tag, strptime(batch_tag, '%Y-%m-%d-%H') AS run_hour
    FROM (SELECT batch_tag FROM runs UNION SELECT batch_tag FROM feature_rows)
),
expected AS (
    SELECT batch_tag, hash, true AS wanted
    FROM tags JOIN distinct_casts ON ts >= run_hour AND ts < run_hour + INTERVAL 2 HOUR
),
listed AS (
    SELECT batch_tag, hash, count(*) AS times, count(DISTINCT category) AS categories
    FROM typed_features
    GROUP BY ALL
)
SELECT batch_tag, count(wanted) AS num_expected, count(times) AS num_listed,
       count(wanted) FILTER (times IS NULL) AS num_missing,
       count(times) FILTER (wanted IS NULL) AS num_stray,
       count(*) FILTER (times > 1) AS num_repeated,
       count(*) FILTER (categories > 1) AS num_conflicting
FROM tags
LEFT JOIN (SELECT * FROM expected FULL JOIN listed USING (batch_tag, hash)) USING (batch_tag)
GROUP BY batch_tag
