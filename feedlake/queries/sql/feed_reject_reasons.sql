-- uses: feed_elements
SELECT response_id, -1 AS pos, provider, batch_tag, 'bad_body' AS reason
FROM feed_bodies
WHERE status = 'bad'
UNION ALL
SELECT response_id, pos, provider, batch_tag, if(well_formed, 'null_hash', 'malformed')
FROM feed_elements
WHERE NOT well_formed OR (record ->> '$.hash') IS NULL
