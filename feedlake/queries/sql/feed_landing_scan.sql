-- uses: feed_bodies
SELECT response_id, provider, batch_tag, fetched_at, length(body) AS body_length, status,
       num_records
FROM feed_bodies
