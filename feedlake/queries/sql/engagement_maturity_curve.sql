-- uses: engagements
SELECT kind,
       greatest(-1, least(72, floor((epoch_us(e.ts) - epoch_us(c.ts)) / 3.6e9)))::INT AS age_hours,
       count(*) AS num_events,
       sum(count(*)) OVER (PARTITION BY kind ORDER BY age_hours)
           / sum(count(*)) OVER (PARTITION BY kind) AS cumulative_share
FROM engagements e
JOIN distinct_casts c ON hash = target_hash
GROUP BY kind, age_hours
