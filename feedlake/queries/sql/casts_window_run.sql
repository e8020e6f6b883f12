-- uses: distinct_casts, nearest_centres
WITH published AS (
    SELECT parent_url, code AS category
    FROM distinct_casts c
    LEFT JOIN nearest_centres n ON n.hash = c.hash AND kind = 'category'
    WHERE window_tag = '2025-02-01-18'
)
SELECT id, passed, count_casts AS count_before, count_casts + if(passed, gain, 0) AS count_after
FROM (
    SELECT *,
           (SELECT count(*) >= 1000 FROM cast_rows WHERE window_tag = '2025-02-01-18') AS passed,
           (SELECT count(*) FROM published JOIN channels ch ON url = parent_url
            WHERE ch.id = count_channel)
           + (SELECT count(*) FROM published WHERE category = count_category) AS gain
    FROM scheduled_actions
)
