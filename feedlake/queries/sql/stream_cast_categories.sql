-- uses: distinct_casts, nearest_centres
SELECT window_start, code AS category, count(*) AS num_casts, avg(similarity) AS mean_similarity
FROM distinct_casts
JOIN nearest_centres USING (hash)
WHERE kind = 'category' AND code IS NOT NULL
GROUP BY ALL
