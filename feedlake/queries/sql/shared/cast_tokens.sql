-- uses: distinct_casts
SELECT hash, unnest(regexp_extract_all(lower(text), '[\p{L}\p{Nd}]+')) AS token
FROM distinct_casts
