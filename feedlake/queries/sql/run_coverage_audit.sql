-- uses: distinct_casts
WITH attempts AS (
    SELECT date_trunc('hour', logical_date) AS run_hour, started_at FROM job_runs
),
per_cast AS (
    SELECT hash, date_trunc('hour', ts) AS hour_start, count(DISTINCT run_hour) AS covering_runs,
           count(run_hour) AS covering, count(*) FILTER (received_at < started_at) AS seeing
    FROM distinct_casts
    LEFT JOIN attempts ON ts >= run_hour AND ts < run_hour + INTERVAL 2 HOUR
    GROUP BY ALL
)
SELECT hour_start, count(*) AS num_casts, covering_runs AS num_runs, covering AS num_attempts,
       count(*) FILTER (seeing = 0) AS num_unseen,
       sum(greatest(seeing - 1, 0))::BIGINT AS num_surplus
FROM per_cast
GROUP BY ALL
