-- uses: feed_elements
SELECT response_id, pos, provider, batch_tag,
       record ->> '$.timestamp' AS ts_text,
       record ->> '$.hash' AS hash,
       try_cast(record ->> '$.author.fid' AS BIGINT) AS fid,
       record ->> '$.author.username' AS username,
       record ->> '$.text' AS text,
       record ->> '$.parent_hash' AS parent_hash,
       record ->> '$.parent_url' AS parent_url,
       record ->> '$.root_parent_url' AS root_parent_url,
       record ->> '$.author.profile.location.address.country_code' AS profile_country,
       try_cast(record ->> '$.author.follower_count' AS BIGINT) AS follower_count,
       try_cast(record ->> '$.author.following_count' AS BIGINT) AS following_count,
       record ->> '$.embeds[0].url' AS embed_url,
       quoted ->> '$.hash' AS embed_hash,
       try_cast(quoted ->> '$.author.fid' AS BIGINT) AS embed_fid,
       quoted ->> '$.author.username' AS embed_username,
       quoted ->> '$.text' AS embed_text,
       if(json_exists(record, '$.reactions'),
          try_cast(record ->> '$.reactions.likes_count' AS BIGINT), 0) AS likes_count,
       if(json_exists(record, '$.reactions'),
          try_cast(record ->> '$.reactions.recasts_count' AS BIGINT), 0) AS recasts_count,
       if(json_exists(record, '$.replies'),
          try_cast(record ->> '$.replies.count' AS BIGINT), 0) AS replies_count,
       fetched_at,
       list_position(['native', 'graph', 'model'], provider) AS provider_rank,
       try_cast(regexp_replace(ts_text, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP) AS ts
FROM (
    SELECT *, if(json_exists(record, '$.embeds[0].url'), NULL,
                 json_extract(record, '$.embeds[0].cast')) AS quoted
    FROM feed_elements
    WHERE well_formed
)
