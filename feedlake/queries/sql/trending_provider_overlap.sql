-- uses: feed_records
WITH pairs AS (
    SELECT batch_tag, unnest(['native', 'native', 'graph']) AS provider_a,
           unnest(['graph', 'model', 'model']) AS provider_b
    FROM (SELECT DISTINCT batch_tag FROM feed_responses)
)
SELECT p.batch_tag, provider_a, provider_b,
       count(DISTINCT hash) FILTER (provider = provider_a) AS num_a,
       count(DISTINCT hash) FILTER (provider = provider_b) AS num_b,
       num_a + num_b - count(DISTINCT hash) AS num_both,
       num_both / nullif(count(DISTINCT hash), 0) AS jaccard
FROM pairs p
LEFT JOIN feed_records r ON r.batch_tag = p.batch_tag AND provider IN (provider_a, provider_b)
GROUP BY p.batch_tag, provider_a, provider_b
