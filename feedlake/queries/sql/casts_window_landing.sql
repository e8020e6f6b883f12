-- uses: runs, cast_rows
SELECT batch_tag, run_hour AS ts_from, run_hour + INTERVAL 2 HOUR AS ts_to,
       count(hash) AS num_rows, num_rows >= 1000 AS passed,
       if(passed, num_rows, 0) AS rows_landed,
       if(passed, count(nullif(parent_hash, '')), 0) AS replies_landed
FROM runs
LEFT JOIN cast_rows ON ts >= run_hour AND ts < run_hour + INTERVAL 2 HOUR
GROUP BY batch_tag, run_hour
