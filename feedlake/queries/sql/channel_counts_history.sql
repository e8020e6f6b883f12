-- uses: run_channel_counts
SELECT * FROM run_channel_counts
