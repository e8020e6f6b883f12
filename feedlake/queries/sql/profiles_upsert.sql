-- uses: feed_records
WITH latest AS (
    SELECT fid, username, follower_count, fetched_at AS updated_at
    FROM feed_records
    WHERE fid IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY fid ORDER BY fetched_at DESC, response_id DESC, pos DESC)
),
changed AS (
    SELECT l.*, if(p.fid IS NULL, 'inserted', 'updated') AS change
    FROM latest l
    LEFT JOIN profiles p ON p.fid = l.fid
    WHERE p.fid IS NULL OR p.updated_at < l.updated_at
)
SELECT * FROM changed
UNION ALL
SELECT fid, username, follower_count, updated_at, 'kept' FROM profiles ANTI JOIN changed USING (fid)
