-- uses: distinct_casts, last_features
SELECT id AS channel, category, count(*) AS num_casts,
       count(*) / sum(count(*)) OVER (PARTITION BY id) AS share,
       row_number() OVER (PARTITION BY id ORDER BY count(*) DESC, category)::INT AS rank
FROM distinct_casts
JOIN last_features USING (hash)
JOIN channels ON url = root_parent_url
WHERE category IS NOT NULL
GROUP BY id, category
