-- uses: distinct_casts, last_features
WITH labelled AS (
    SELECT hash, category, topic,
           [unicode(c) FOR c IN regexp_extract_all(ifnull(text, ''), '(?s).')] AS points
    FROM distinct_casts
    LEFT JOIN last_features USING (hash)
),
numbers AS (
    SELECT hash, place, count(*)::DOUBLE AS value,
           sum(value * value) OVER (PARTITION BY hash) AS square
    FROM (
        SELECT hash, unnest([(31 * pair[1] + pair[2]) % 384
                             FOR pair IN list_zip(points, points[2:], true)]) AS place
        FROM labelled
    )
    GROUP BY hash, place
),
-- A sum points the same way as a mean.
centres AS (
    SELECT kind, code, place, sum(value) AS weight,
           sum(weight * weight) OVER (PARTITION BY kind, code) AS square
    FROM (UNPIVOT (SELECT hash, category, topic FROM labelled) ON category, topic
          INTO NAME kind VALUE code)
    JOIN numbers USING (hash)
    GROUP BY kind, code, place
),
nearest AS (
    SELECT hash, kind, code, sum(value * weight) / sqrt(any_value(n.square * c.square)) AS cosine
    FROM numbers n
    JOIN centres c USING (place)
    GROUP BY hash, kind, code
    QUALIFY row_number() OVER (PARTITION BY hash, kind ORDER BY round(cosine, 12) DESC, code) = 1
),
assigned AS (
    SELECT hash, kind, if(cosine >= 0.5, code, NULL) AS code, ifnull(cosine, 0) AS cosine
    FROM (SELECT DISTINCT hash FROM numbers)
    CROSS JOIN (SELECT DISTINCT kind FROM centres)
    LEFT JOIN nearest USING (hash, kind)
)
SELECT l.hash, l.category AS old_category, l.topic AS old_topic,
       k.code AS category, k.cosine AS category_similarity,
       t.code AS topic, t.cosine AS topic_similarity
FROM labelled l
LEFT JOIN assigned k ON k.hash = l.hash AND k.kind = 'category'
LEFT JOIN assigned t ON t.hash = l.hash AND t.kind = 'topic'
