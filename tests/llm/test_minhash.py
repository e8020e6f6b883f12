import itertools
import struct

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import col, lit

from feedlake.llm.expressions import window_hashes, words
from feedlake.llm.minhash import MinHasher, as_hex, with_minhash
from tests.building import make_df, collect_sorted
from tests.llm.brute_force import ngrams
from tests.llm.corpus import (
    assert_preserves_columns,
    assert_no_python_udfs,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    split_words,
)


def estimate_similarities(spark, pairs, hasher=MinHasher()):
    rows = [(n, *pair) for n, pair in enumerate(pairs)]
    pairs_df = make_df(spark, "n bigint, one string, other string", rows)
    similarity = hasher.likeness(
        hasher.fingerprint(pairs_df.one), hasher.fingerprint(pairs_df.other)
    )
    return np.array(
        [value for _, value in collect_sorted(pairs_df.select("n", similarity))]
    )


def jaccard(left, right):
    left_set, right_set = (set(ngrams(text.split(), 5)) for text in (left, right))
    return len(left_set & right_set) / len(left_set | right_set)


@pytest.mark.parametrize(
    ("num_words", "hasher"),
    [
        (8, MinHasher()),
        (60, MinHasher()),
        (1_500, MinHasher()),
        (60, MinHasher(bins=1024, bits=1)),
    ],
)
def test_estimates_are_unbiased_regardless_of_empty_bins(spark, num_words, hasher):
    pairs = [
        [
            f"{generate_text(num_words, n)} {generate_text(num_words // 3, (n, side))}"
            for side in range(2)
        ]
        for n in range(100)
    ]
    errors = estimate_similarities(spark, pairs, hasher) - [
        jaccard(*pair) for pair in pairs
    ]
    assert abs(errors.mean()) < 0.012 and errors.std() < 0.05


def test_unrelated_short_texts_have_low_similarity(spark):
    estimates = estimate_similarities(
        spark, [(f"one {n}", f"other {n}") for n in range(200)]
    )
    assert estimates.min() == 0 and estimates.max() < 0.1


def test_non_empty_bin_stores_low_bits_of_min_hash(spark):
    docs_df = with_minhash(make_documents_df(spark, [(1, generate_text(400, "bins"))]))
    shingles = window_hashes(words(docs_df.text), 5)
    hashes, digits = docs_df.select(shingles, as_hex(docs_df.fingerprint)).first()
    min_by_bin = {(value >> 56) + 128: value for value in sorted(hashes, reverse=True)}
    assert 150 < len(min_by_bin) < len(digits) == 256
    assert all(
        digits[bin_id] == f"{value % 16:x}" for bin_id, value in min_by_bin.items()
    )


def test_edge_case_fingerprints_match_iff_words_match(spark):
    docs_df = with_minhash(make_documents_df(spark, make_edge_case_rows()))
    actual = [
        (tuple(split_words(row.text)), tuple(row.fingerprint))
        for row in docs_df.collect()
    ]
    assert len(actual) == len(make_edge_case_rows()) and all(
        len(fingerprint) == 16 for _, fingerprint in actual
    )
    assert len(set(actual)) == len(dict(actual)) == len(set(dict(actual).values()))
    assert_no_python_udfs(docs_df)


def test_ignores_case_and_whitespace_and_treats_null_text_as_empty(spark):
    assert estimate_similarities(
        spark, [("A b\nc d e F", " a b c  d e f"), (None, " ")]
    ).tolist() == [1, 1]
    null_fingerprint = lit(None).cast("array<long>")
    assert (
        spark.range(1)
        .select(MinHasher().likeness(null_fingerprint, null_fingerprint))
        .first()[0]
        is None
    )


def test_handles_empty_input_and_preserves_columns(spark):
    assert with_minhash(make_documents_df(spark, [])).count() == 0
    input_df = with_conflicting_columns(make_documents_df(spark, [(1, "a")]))
    assert_preserves_columns(input_df, with_minhash(input_df), ["fingerprint"])


@pytest.mark.parametrize(
    "settings", [{"bins": 100}, {"bins": 8}, {"bits": 3}, {"shingle_words": 0}]
)
def test_rejects_invalid_settings(settings):
    with pytest.raises(ValueError):
        MinHasher(**settings)


def chained_hash(*parts: bytes) -> int:
    """Reproduce Spark's multi-column `xxhash64`, which seeds each hash with the previous one."""
    seed = 42
    for part in parts:
        seed = xxhash.xxh64_intdigest(part, seed)
    return seed - (seed >> 63 << 64)


@pytest.mark.parametrize("num_words", [4, 40, 2_000])
def test_fingerprint_matches_reference_in_every_bin(spark, num_words):
    pack_int = struct.Struct("<i").pack
    pack_long = struct.Struct("<q").pack
    text = generate_text(num_words, 1)
    word_hashes = [pack_long(chained_hash(word.encode())) for word in text.split()]
    shingles = sorted(itertools.starmap(chained_hash, itertools.pairwise(word_hashes)))
    min_by_bin = {(value >> 58) + 32: value for value in reversed(shingles)}
    probe_expr = "transform(sequence(0, 5), turn -> pmod(hash(int(id), turn), 64))"
    digits = ""
    for bin_id, probes in collect_sorted(spark.range(64).selectExpr("id", probe_expr)):
        fallbacks = sorted(
            min_by_bin,
            key=lambda candidate: chained_hash(pack_int(bin_id), pack_int(candidate)),
        )
        donor_hash = next(
            min_by_bin[candidate]
            for candidate in probes + fallbacks
            if candidate in min_by_bin
        )
        digits += f"{min_by_bin.get(bin_id, chained_hash(pack_long(donor_hash), pack_int(bin_id))) % 16:x}"
    hashed_df = with_minhash(
        make_documents_df(spark, [(1, text)]), MinHasher(shingle_words=2, bins=64)
    )
    assert collect_sorted(hashed_df.select(as_hex(col("fingerprint")))) == [(digits,)]
