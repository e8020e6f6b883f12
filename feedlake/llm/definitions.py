"""DuckDB reference implementations of the corpus queries that can be expressed in SQL.

The statements favour readability over performance. Tests validate query results against them.
"""

from string import ascii_lowercase, ascii_uppercase

_WORDS_SQL = r"""
    SELECT doc_id, ifnull(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words, len(words) AS n_words
    FROM documents"""


def _windows_sql(size: int) -> str:
    return f"""
        SELECT doc_id, unnest(range(1, n_words - {size} + 2)) AS start,
               unnest([array_to_string(words[i : i + {size} - 1], ' ')
                       FOR i IN range(1, n_words - {size} + 2)]) AS passage
        FROM split"""


SUBSTRING_REMOVALS_SQL = f"""
WITH split AS ({_WORDS_SQL}),
windows AS ({_windows_sql(50)}),
repeated AS (FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY passage)),
covered AS (SELECT doc_id, unnest(range(start, start + 50)) AS place FROM repeated),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS rest
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(1, n_words + 1)) AS place FROM split)
    ANTI JOIN covered USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, n_words, n_words - ifnull(n_kept, 0) AS n_removed,
       sha256(ifnull(rest, '')) AS kept_sha256
FROM split
LEFT JOIN kept USING (doc_id)
"""

QUALITY_VERDICTS_SQL = rf"""
WITH split AS ({_WORDS_SQL}),
windows AS ({_windows_sql(8)}),
repeated AS (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, passage) > 1),
covered AS (SELECT DISTINCT doc_id, unnest(range(start, start + 8)) AS place FROM repeated),
measured AS (
    SELECT doc_id, n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           [l FOR l IN split(body, chr(10)) IF regexp_matches(l, '[^\x20\x09-\x0D]')] AS lines,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           (SELECT count(*) FROM covered WHERE covered.doc_id = split.doc_id) AS n_repeat_words,
           len(regexp_extract_all(body, '[\pL\pM]')) AS n_letters,
           len(regexp_extract_all(body, '\p{{Lu}}')) AS n_capitals,
           len([pair FOR pair IN list_zip(words, words[2:]) IF pair[1] = pair[2]]) AS n_echoes
    FROM split
),
judged AS (
    SELECT *,
           [n_words < 20, 100 * n_repeat_words > 30 * n_words, 10 * n_symbols > n_words,
            2 * n_dup_lines > len(lines), word_chars < 2 * n_words, word_chars > 15 * n_words,
            2 * n_letters < word_chars, 10 * n_capitals > 3 * n_letters,
            10 * n_echoes > 3 * n_words] AS failed,
           list_sum([failed[bit + 1]::BIGINT << bit FOR bit IN range(9)])::BIGINT AS failure_bits,
           ['too_few_words', 'repeated_passages', 'symbol_heavy', 'duplicate_lines', 'short_words',
            'long_words', 'few_letters', 'shouting', 'stuttering'] AS rules,
           if(bit_count(failure_bits) = 1, rules[list_position(failed, true)], NULL) AS sole_cause
    FROM measured
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       failed[1] OR failed[2] AS base_failed, failure_bits = 0 AS kept,
       failure_bits, 2 AS policy_version, sole_cause,
       nullif(count(sole_cause) OVER (PARTITION BY sole_cause), 0) AS n_rescued
FROM judged
"""

SIMILAR_SET_GROUPS_SQL = f"""
WITH RECURSIVE split AS ({_WORDS_SQL}),
shingles AS (
    SELECT DISTINCT doc_id, translate(passage, '{ascii_uppercase}', '{ascii_lowercase}') AS shingle
    FROM ({_windows_sql(2)} UNION ALL SELECT doc_id, 1, words[1] FROM split WHERE n_words = 1)
),
sizes AS (SELECT doc_id, count(*) AS n_shingles FROM shingles GROUP BY doc_id),
shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n_shared
    FROM shingles a
    JOIN shingles b USING (shingle)
    GROUP BY ALL
),
links AS MATERIALIZED (
    SELECT one, other
    FROM shared
    JOIN sizes a ON a.doc_id = one
    JOIN sizes b ON b.doc_id = other
    WHERE 100 * n_shared >= 80 * (a.n_shingles + b.n_shingles - n_shared)
),
reach AS (
    SELECT doc_id, doc_id AS reached FROM split
    UNION
    SELECT doc_id, other FROM reach JOIN links ON one = reached
)
SELECT doc_id, ifnull(any_value(n_shingles), 0) AS n_shingles, min(reached) AS component_id,
       doc_id = component_id AS kept
FROM reach
LEFT JOIN sizes USING (doc_id)
GROUP BY doc_id
"""


def _assign_codes_sql(codebooks: str) -> str:
    return f"""
        SELECT vec_id, part, entry, sum((c.value - e.value) * (c.value - e.value)) AS distance
        FROM components c
        JOIN {codebooks} e USING (part, place)
        GROUP BY vec_id, part, entry
        QUALIFY row_number() OVER (PARTITION BY vec_id, part ORDER BY distance, entry) = 1"""


def _update_codebooks_sql(codebooks: str) -> str:
    return f"""
        SELECT part, entry, place, ifnull(mean, value) AS value
        FROM {codebooks}
        LEFT JOIN (
            SELECT part, entry, place, floor(sum(value) / count(*))::BIGINT AS mean
            FROM components
            JOIN ({_assign_codes_sql(codebooks)}) USING (vec_id, part)
            GROUP BY ALL
        ) USING (part, entry, place)"""


COMPRESSED_VECTORS_SQL = f"""
WITH kept AS (
    FROM embeddings WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
),
components AS (
    SELECT vec_id, place // (width // 16) AS part, place, floor(256 * x::DOUBLE)::BIGINT AS value
    FROM (SELECT vec_id, len(embedding) AS width, unnest(embedding) AS x,
                 unnest(range(width)) AS place FROM kept)
),
seeds AS (
    SELECT part, dense_rank() OVER (ORDER BY vec_id) - 1 AS entry, place, value
    FROM components
    QUALIFY entry < 64
),
moved_once AS ({_update_codebooks_sql("seeds")}),
moved_twice AS ({_update_codebooks_sql("moved_once")}),
coded AS (
    SELECT vec_id, string_agg(printf('%02x', entry), '' ORDER BY part) AS code,
           sum(distance)::BIGINT AS error
    FROM ({_assign_codes_sql("moved_twice")})
    GROUP BY vec_id
)
SELECT vec_id, code, error, (sum(error) OVER (PARTITION BY label))::BIGINT AS label_error,
       (SELECT sha256(string_agg(value, ',' ORDER BY part, entry, place)) FROM moved_twice)
           AS codebooks_sha256
FROM coded
JOIN kept USING (vec_id)
"""
