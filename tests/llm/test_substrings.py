import hashlib
import random

import pyarrow as pa
import pytest

from feedlake.llm import queries, substrings
from feedlake.llm.substrings import remove_repeated_passages
from feedlake.llm.window_blocks import Router
from tests.building import collect_sorted, session_settings
from tests.llm import brute_force
from tests.llm.corpus import (
    assert_preserves_columns,
    make_documents_df,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    split_words,
)


def assert_equals_brute_force(spark, rows, window_size, **kwargs):
    deduped_rows = remove_repeated_passages(
        make_documents_df(spark, rows), window_size, **kwargs
    ).collect()
    expected = [
        (
            id,
            text is None,
            kept_words,
            len(split_words(text)),
            len(split_words(text)) - len(kept_words),
        )
        for (id, text), kept_words in zip(
            rows, brute_force.deduplicate_substrings(rows, window_size)
        )
    ]
    actual = [
        (id, text is None, split_words(text), n_words, n_removed)
        for id, text, n_words, n_removed, _ in deduped_rows
    ]
    assert sort_rows(actual) == sort_rows(expected)


def test_sample_corpus_matches_brute_force(spark, sample_folder):
    rows = collect_sorted(queries.read_table(spark, sample_folder), "doc_id", "text")
    expected = []
    for (id, text), kept_words in zip(
        rows, brute_force.deduplicate_substrings(rows, 50)
    ):
        n_words, digest = (
            len(split_words(text)),
            hashlib.sha256(" ".join(kept_words).encode()).hexdigest(),
        )
        expected.append((id, n_words, n_words - len(kept_words), digest))
    assert collect_sorted(queries.substring_removals(spark, sample_folder)) == expected
    assert any(0 < n_removed < n_words for _, n_words, n_removed, _ in expected)


def test_long_windows_distinguish_thue_morse_text_from_complement(spark):
    thue_morse, complement = (
        " ".join(alphabet[n.bit_count() % 2] for n in range(1_024))
        for alphabet in ("ab", "ba")
    )
    rows = [
        (1, thue_morse),
        (2, complement),
        (3, f"{generate_text(70, 3)} {thue_morse} end"),
        (4, f"{thue_morse[:-1]}x"),
        (5, "a"),
    ]
    assert_equals_brute_force(spark, rows, 1_024)


@pytest.mark.usefixtures("without_broadcasts")
def test_edge_cases_match_brute_force(spark):
    assert_equals_brute_force(spark, make_edge_case_rows(), 50)


@pytest.mark.parametrize(("size", "batch_rows"), [(1, 1_000), (9, 1), (9, 17)])
def test_overlapping_repeats_within_and_across_batches(spark, size, batch_rows):
    rng = random.Random(size)
    rows = [
        (rng.randint(-50, 50), " ".join(rng.choices("ab", k=n % 40))) for n in range(80)
    ]
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": f"{batch_rows}"}
    ):
        assert_equals_brute_force(spark, rows, size)


def test_multi_pass_shuffle_colocates_matching_windows(spark):
    assert Router.for_buckets(20_000_000) == Router(fan_out=4_473, passes=2)
    rows = [
        *make_edge_case_rows(),
        *(
            (n, f"{generate_text(n, n)} {generate_text(60, n % 7)}")
            for n in range(10, 70)
        ),
    ]
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "5"}):
        assert_equals_brute_force(spark, rows, 50, max_fan_out=2)


def test_merges_removed_intervals_and_preserves_surrounding_whitespace(spark):
    texts = [
        "a b c",
        "d e f",
        "x\n\na b c d e f y\ta b c\n",
        "a b  c\nz ",
        "p q r p q r",
        "a b c",
    ]
    deduped_df = remove_repeated_passages(
        make_documents_df(spark, list(enumerate(texts))), 3
    )
    assert [
        row[1:] for row in collect_sorted(deduped_df, "doc_id", "text", "removed")[2:]
    ] == [
        ("x\n\ny", [(1, 7), (8, 11)]),
        ("z ", [(0, 3)]),
        ("p q r p q r", []),
        ("", [(0, 3)]),
    ]


def test_passage_shared_by_all_documents_is_shuffled_once_per_batch():
    rows = [
        {"doc_id": n // 2, "variant": 0, "text": generate_text(60, "hot")}
        for n in range(2_000)
    ]
    batch = pa.RecordBatch.from_pylist(rows)
    blocks = pa.Table.from_batches(substrings._route_windows(batch, 50, Router(8, 1)))
    assert sum(blocks.drop_null()["size"].to_pylist()) == 11
    assert sum(blocks["size"].to_pylist()) == 11 * 1_000


def test_deduplicates_windows_within_document_before_comparison():
    batch = pa.RecordBatch.from_pylist(
        [{"doc_id": 1, "variant": 0, "text": "0 0 1 " * 100_000}]
    )
    blocks = pa.Table.from_batches(substrings._route_windows(batch, 50, Router(8, 1)))
    assert sum(blocks.drop_null()["size"].to_pylist()) == 3


@pytest.mark.parametrize("max_fan_out", [2, 8])
def test_repeats_within_document_are_kept_or_removed_with_first_occurrence(
    spark, max_fan_out
):
    def make_text(n):
        unique = generate_text(55, n)
        shared = generate_text(52, f"shared {n % 3}")
        return " ".join(
            [unique, "0 " * 10 * n, shared, unique, shared, "0 1 " * 7 * n, unique]
        )

    rows = [(n, make_text(n)) for n in range(20)] + [
        (4, make_text(19)),
        (None, make_text(30)),
    ]
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        assert_equals_brute_force(spark, rows, 50, max_fan_out=max_fan_out)


def test_handles_empty_input_and_preserves_columns(spark):
    assert remove_repeated_passages(make_documents_df(spark, [])).count() == 0
    input_df = with_conflicting_columns(make_documents_df(spark, [(1, "a")]))
    deduped_df = remove_repeated_passages(input_df)
    assert_preserves_columns(input_df, deduped_df, ["n_words", "n_removed", "removed"])
