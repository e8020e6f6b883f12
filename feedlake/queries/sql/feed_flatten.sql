-- uses: feed_records
SELECT * EXCLUDE (fetched_at, provider_rank, ts) FROM feed_records
