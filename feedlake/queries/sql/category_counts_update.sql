-- uses: typed_features
SELECT id, count_channel, count_category,
       count_casts + (SELECT count(DISTINCT (batch_tag, hash)) FROM typed_features
                      WHERE category = count_category) AS count_casts
FROM scheduled_actions
