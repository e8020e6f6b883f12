SELECT response_id, provider, batch_tag, fetched_at, body,
       CASE WHEN json_type(doc, '$.casts') = 'ARRAY'
            THEN json_array_length(doc, '$.casts')::INTEGER ELSE 0 END AS num_records,
       CASE WHEN doc IS NULL OR json_type(doc, '$.casts') <> 'ARRAY' THEN 'bad'
            WHEN num_records > 0 THEN 'ok' ELSE 'empty' END AS status,
       doc
FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS doc FROM feed_responses)
