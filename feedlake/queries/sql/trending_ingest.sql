-- uses: new_trending
SELECT * FROM new_trending
