-- uses: feed_bodies
WITH elements AS (
    SELECT response_id, provider, batch_tag, fetched_at,
           unnest(range(num_records))::INTEGER AS pos,
           unnest(json_extract(doc, '$.casts[*]')) AS record
    FROM feed_bodies
    WHERE status = 'ok'
),
shape (parent, key, expected, required) AS (
    VALUES ('$', '.timestamp', 'time', true),
           ('$', '.hash', 'str', true),
           ('$', '.text', 'str', true),
           ('$', '.parent_hash', 'str', true),
           ('$', '.parent_url', 'str', true),
           ('$', '.root_parent_url', 'str', true),
           ('$', '.author', 'object', true),
           ('$.author', '.fid', 'int', true),
           ('$.author', '.username', 'str', true),
           ('$.author', '.follower_count', 'int', true),
           ('$.author', '.following_count', 'int', true),
           ('$.author', '.profile', 'object', false),
           ('$.author.profile', '.location', 'object', false),
           ('$.author.profile.location', '.address', 'object or null', false),
           ('$.author.profile.location.address', '.country_code', 'str', true),
           ('$', '.embeds', 'array', false),
           ('$', '.embeds[0]', 'object', false),
           ('$.embeds[0]', '.url', 'str', false),
           ('$.embeds[0]', '.cast', 'object', false),
           ('$.embeds[0].cast', '.hash', 'str', true),
           ('$.embeds[0].cast', '.text', 'str', true),
           ('$.embeds[0].cast', '.author', 'object', true),
           ('$.embeds[0].cast.author', '.fid', 'int', true),
           ('$.embeds[0].cast.author', '.username', 'str', true),
           ('$', '.reactions', 'object', false),
           ('$.reactions', '.likes_count', 'int', true),
           ('$.reactions', '.recasts_count', 'int', true),
           ('$', '.replies', 'object', false),
           ('$.replies', '.count', 'int', true)
),
cells AS (
    SELECT response_id, pos, expected, required,
           json_type(record, parent || key) AS found,
           json_extract_string(record, parent || key) AS cell
    FROM elements
    JOIN shape ON json_type(record, parent) = 'OBJECT'
    WHERE NOT (starts_with(parent || key, '$.embeds[0].cast')
               AND json_exists(record, '$.embeds[0].url'))
),
verdicts AS (
    SELECT response_id, pos, bool_and(CASE
        WHEN found IS NULL THEN NOT required
        WHEN found = 'NULL' THEN expected NOT IN ('object', 'array')
        WHEN expected = 'str' THEN found = 'VARCHAR'
        WHEN expected = 'int'
            THEN found IN ('BIGINT', 'UBIGINT') AND try_cast(cell AS BIGINT) IS NOT NULL
        WHEN expected = 'time'
            THEN try_strptime(cell[:19], '%Y-%m-%dT%H:%M:%S') IS NOT NULL
             AND cell SIMILAR TO '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?'
        WHEN expected = 'array' THEN found = 'ARRAY'
        ELSE found = 'OBJECT' END) AS sound
    FROM cells
    GROUP BY ALL
)
SELECT elements.*, coalesce(sound, false) AS well_formed
FROM elements
LEFT JOIN verdicts USING (response_id, pos)
