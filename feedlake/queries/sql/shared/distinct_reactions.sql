SELECT DISTINCT * REPLACE (nullif(target_hash, '<nil>') AS target_hash) FROM reactions
