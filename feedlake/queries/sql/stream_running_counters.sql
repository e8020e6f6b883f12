-- uses: distinct_casts, last_features
SELECT id, count_channel, count_category,
       count_casts
       + (SELECT count(*) FROM distinct_casts JOIN channels ch ON url = parent_url
          WHERE ch.id = count_channel)
       + (SELECT count(*) FROM distinct_casts JOIN last_features USING (hash)
          WHERE category = count_category) AS count_casts
FROM scheduled_actions
