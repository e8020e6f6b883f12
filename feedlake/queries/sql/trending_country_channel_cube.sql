WITH located AS (
    SELECT ifnull(nullif(lower(profile_country), ''), 'unknown') AS land,
           ifnull((SELECT min(id) FROM channels WHERE url = root_parent_url), 'none') AS place,
           fid, likes_count, follower_count
    FROM trending_casts
)
SELECT ['both', 'country', 'channel', 'all'][grouping(land, place) + 1] AS level,
       ifnull(land, '*') AS country, ifnull(place, '*') AS channel,
       count(*) AS num_casts, count(DISTINCT fid) AS num_authors,
       sum(ifnull(likes_count, 0))::BIGINT AS total_likes,
       median(follower_count)::DOUBLE AS median_followers
FROM located
GROUP BY CUBE (land, place)
HAVING count(*) > 0
