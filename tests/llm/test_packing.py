import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from feedlake.llm import packing, queries
from tests.building import make_df, collect_sorted
from tests.llm import brute_force
from tests.llm.corpus import (
    assert_preserves_columns,
    make_documents_df,
    sort_rows,
    make_edge_case_rows,
    with_conflicting_columns,
)


def expected_pieces(rows, capacity, tokenizer_name=queries.BYTE_TOKENIZER):
    tokenizer = Tokenizer.from_file(
        queries.tokenizer_path(tokenizer_name).removeprefix("file://")
    )
    for id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        start = 0
        length = len(token_ids) % capacity or capacity
        for piece in range(math.ceil(len(token_ids) / capacity)):
            yield id, piece, start, length, np.array(
                token_ids[start : start + length], "<u4"
            ).tobytes()
            start, length = start + length, capacity


def lengths_by_sequence(packed_df, capacity):
    sequences = {}
    for sequence_id, offset, length in collect_sorted(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == sum(sequences.setdefault(sequence_id, [])) <= capacity - length
        sequences[sequence_id].append(length)
    return [sorted(lengths) for lengths in sequences.values()]


def plan_sequence_lengths(lengths, capacity):
    plan = packing.best_two_fit(Counter(lengths), capacity)
    return [
        sorted(pattern.elements()) for pattern, repeats in plan for _ in range(repeats)
    ]


def test_sample_corpus_matches_reference_tokenizer_and_packs_efficiently(
    spark, sample_folder
):
    rows = collect_sorted(queries.read_table(spark, sample_folder), "doc_id", "text")
    expected = [
        (*piece, zlib.crc32(token_bytes))
        for *piece, token_bytes in expected_pieces(rows, 2_048)
    ]
    packed_df = queries.packed_pieces(spark, sample_folder)
    assert [row[:5] for row in collect_sorted(packed_df)] == expected
    min_sequences = math.ceil(sum(piece[3] for piece in expected) / 2_048)
    assert len(lengths_by_sequence(packed_df, 2_048)) <= 1.005 * min_sequences


@pytest.mark.parametrize("name", [queries.BYTE_TOKENIZER, "word_bpe_49k.json"])
def test_splits_edge_cases_and_unicode_whitespace(spark, name):
    rng = random.Random(0)
    parts = [
        *"  \n\t\r\x1c\x85\xa0\u1680\u2003\u2028\u205f\u3000aZé1,.'àĀ語",
        "'s",
        "<|endoftext|>",
    ]
    rows = [
        *make_edge_case_rows(),
        *((n, "".join(rng.choices(parts, k=n % 40))) for n in range(2_000)),
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    pieces_df = packing.split_into_pieces(
        docs_df, queries.tokenizer_path(name), capacity=16
    )
    assert collect_sorted(pieces_df) == sort_rows(expected_pieces(rows, 16, name))


def test_swapping_shortest_piece_for_two_saves_a_bin():
    assert plan_sequence_lengths([5, 4, 3, 3, 3, 2], 10) == [[2, 3, 5], [3, 3, 4]]


@given(st.lists(st.integers(1, 20), max_size=30), st.integers(1, 4))
def test_histogram_plan_matches_brute_force_packing(lengths, copies):
    assert plan_sequence_lengths(lengths * copies, 20) == brute_force.best_two_fit(
        lengths * copies, 20
    )


@pytest.mark.parametrize("partitions", [1, 7])
def test_packing_follows_plan_with_skewed_lengths(spark, partitions):
    lengths = [7] * 5_000 + random.Random(0).choices(range(1, 101), k=2_000)
    pieces_df = make_df(
        spark, "length bigint", [(length,) for length in lengths]
    ).repartition(partitions)
    assert lengths_by_sequence(
        packing.pack_pieces(pieces_df, 100), 100
    ) == plan_sequence_lengths(lengths, 100)


def test_sequences_contain_each_piece_at_its_offset(spark):
    path = queries.tokenizer_path(queries.BYTE_TOKENIZER)
    packed_df = packing.pack_pieces(
        packing.split_into_pieces(make_documents_df(spark, make_edge_case_rows()), path)
    )
    sequences = {
        row.sequence_id: row for row in packing.assemble_sequences(packed_df).collect()
    }
    for piece in packed_df.collect():
        sequence = sequences[piece.sequence_id]
        assert sequence.ids[4 * piece.offset :].startswith(piece.ids)
        assert sequence.doc_ids[sequence.offsets.index(piece.offset)] == piece.doc_id


@pytest.mark.parametrize("length", [None, 0, 2_049])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="no length between"):
        packing.pack_pieces(make_df(spark, "length bigint", [(5,), (length,)]))


def test_handles_empty_input_and_preserves_columns(spark):
    path = queries.tokenizer_path(queries.BYTE_TOKENIZER)
    pieces_df = packing.split_into_pieces(make_documents_df(spark, []), path)
    assert packing.pack_pieces(pieces_df).count() == 0
    input_df = (
        with_conflicting_columns(spark.range(1, 3))
        .drop("length")
        .withColumnRenamed("id", "length")
    )
    packed_df = packing.pack_pieces(input_df)
    assert_preserves_columns(
        input_df.drop("length"), packed_df.drop("length"), ["sequence_id", "offset"]
    )
