-- uses: feed_records
WITH bodies AS (
    SELECT batch_tag, provider, count(*) AS num_responses,
           count(*) FILTER (status = 'bad') AS num_bad,
           count(*) FILTER (status = 'empty') AS num_empty,
           sum(num_records)::BIGINT AS num_records
    FROM feed_bodies
    GROUP BY ALL
),
records AS (
    SELECT *, provider_rank = max(provider_rank) OVER (PARTITION BY batch_tag, hash) AS kept
    FROM feed_records
)
SELECT bodies.*, count(pos) AS num_well_formed, count(DISTINCT hash) AS num_distinct,
       count(DISTINCT hash) FILTER (kept) AS num_kept
FROM bodies
LEFT JOIN records USING (batch_tag, provider)
GROUP BY ALL
