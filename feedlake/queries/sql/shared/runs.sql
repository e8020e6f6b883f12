SELECT date_trunc('hour', logical_date) AS run_hour,
       strftime(logical_date, '%Y-%m-%d-%H') AS batch_tag,
       max(started_at) AS started_at
FROM job_runs
GROUP BY ALL
