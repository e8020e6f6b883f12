SELECT row_id, batch_tag, hash,
       CASE WHEN f.fid SIMILAR TO '-?[0-9]{1,18}(\.[0-9]+)?'
            THEN split_part(f.fid, '.', 1)::BIGINT END AS fid,
       nullif(f.lang, '') AS lang,
       CASE WHEN f.category SIMILAR TO '-?[0-9]{1,18}(\.0+)?'
            THEN split_part(f.category, '.', 1)::BIGINT END AS category,
       CASE WHEN f.topic SIMILAR TO '-?[0-9]{1,18}(\.0+)?'
            THEN split_part(f.topic, '.', 1)::BIGINT END AS topic,
       f.fid AS fid_cell, f.category AS category_cell, f.topic AS topic_cell
FROM feature_rows f
