"""Test token alignment against the tokenizer libraries and a byte-level reference implementation."""

import hashlib
import json
import os
import random
from collections import Counter
from functools import cache
from unittest.mock import patch

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, pre_tokenizers

from feedlake.llm import alignment, queries
from feedlake.llm.alignment import (
    count_id_pairs,
    get_token_links,
    with_alignment,
    with_link_support,
)
from feedlake.llm.incidence import LinkKind
from feedlake.llm.queries import BYTE_TOKENIZER, PIECE_MODEL, tokenizer_path
from feedlake.llm.token_cache import packed
from feedlake.llm.vocabularies import Vocabulary
from feedlake.operators.bounds import BROADCAST_LIMIT_SETTING
from feedlake.operators.joins import salted_join
from tests.building import collect_sorted, session_settings
from tests.llm.corpus import (
    assert_preserves_columns,
    make_documents_df,
    huge_text,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

COUNT_COLUMNS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
EDGE_CASE_TEXTS = [
    " ",
    "  two  spaces ",
    "<|endoftext|> and <s> and </s> and <unk> and <0x41>",
    "日本語のテキスト \U0001f9ff é  ­\x00\x7f",
    "tabs\tand\r\nlines\n\n it's 12345.",
    "a" * 300,
    "\n",
    generate_text(200, "cyrillic", "cc"),
]
ROWS = make_edge_case_rows() + list(enumerate(EDGE_CASE_TEXTS, 100))


@pytest.fixture(scope="module")
def sides(spark):
    vocab_a = Vocabulary.byte_level(spark, tokenizer_path(BYTE_TOKENIZER))
    return vocab_a, Vocabulary.sentence_piece(spark, tokenizer_path(PIECE_MODEL))


@cache
def libraries():
    tokenizer_dir = os.environ["TOKENIZER_DIR"]
    tokenizer_a = Tokenizer.from_file(os.path.join(tokenizer_dir, BYTE_TOKENIZER))
    tokenizer_a.encode_special_tokens = True
    alphabet = sorted(map(ord, pre_tokenizers.ByteLevel.alphabet()))
    byte_decoder = dict(
        zip(
            (codepoint for codepoint in alphabet if codepoint > 255),
            sorted({*range(256)} - {*alphabet}),
        )
    )
    return (
        tokenizer_a,
        byte_decoder,
        SentencePieceProcessor(model_file=os.path.join(tokenizer_dir, PIECE_MODEL)),
    )


@cache
def aligned(text):
    """Return both token ID lists, byte overlap per position pair, and positions per aligned group."""
    tokenizer_a, byte_decoder, tokenizer_b = libraries()
    encoded = tokenizer_a.encode(f" {text or ''}", add_special_tokens=False)
    b_ids = tokenizer_b.encode(text or "")
    a_bytes = [
        token.translate(byte_decoder).encode("latin-1") for token in encoded.tokens
    ]
    b_bytes = [
        (
            bytes.fromhex(piece[3:5])
            if tokenizer_b.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )
        for token_id, piece in zip(b_ids, tokenizer_b.id_to_piece(b_ids))
    ]
    if not text or not b"".join(a_bytes) == b"".join(b_bytes) == f" {text}".encode():
        return [], [], Counter(), []
    byte_to_token_maps = (
        [pos for pos, token in enumerate(tokens) for _ in token]
        for tokens in (a_bytes, b_bytes)
    )
    overlaps = Counter(zip(*byte_to_token_maps))
    groups = []
    for a_pos, b_pos in overlaps:
        if not groups or (a_pos not in groups[-1][0] and b_pos not in groups[-1][1]):
            groups.append(({}, {}))
        groups[-1][0][a_pos], groups[-1][1][b_pos] = None, None
    return encoded.ids, b_ids, overlaps, groups


def expected_links(text, kind):
    a_ids, b_ids, overlaps, groups = aligned(text)
    group_links = {
        (a_pos, b_pos): 1
        for a_positions, b_positions in groups
        for a_pos in a_positions
        for b_pos in b_positions
    }
    links = overlaps if kind is LinkKind.OVERLAP else group_links
    return [
        (a_pos, b_pos, a_ids[a_pos], b_ids[b_pos], weight)
        for (a_pos, b_pos), weight in links.items()
    ]


def expected_pair_counts(rows, kind=LinkKind.OVERLAP):
    pairs_per_doc = (
        {link[2:4] for link in expected_links(text, kind)} for _, text in rows
    )
    counts = Counter(pair for pairs in pairs_per_doc for pair in pairs)
    max_counts = {a_id: count for (a_id, _), count in reversed(counts.most_common())}
    return {
        pair: (count, count == max_counts[pair[0]]) for pair, count in counts.items()
    }


def expected_summaries(rows, counts):
    for doc_id, text in rows:
        *id_lists, overlaps, groups = aligned(text)
        support = [
            counts.get(link[2:4], (0, 0))
            for link in expected_links(text, LinkKind.OVERLAP)
        ]
        formatted_groups = ";".join(
            "|".join(
                ",".join(str(token_ids[pos]) for pos in positions)
                for token_ids, positions in zip(id_lists, group)
            )
            for group in groups
        )
        sums = sum(is_best for _, is_best in support), sum(
            count for count, _ in support
        )
        num_group_links = sum(
            len(a_positions) * len(b_positions) for a_positions, b_positions in groups
        )
        yield doc_id, *map(len, id_lists), len(groups), len(
            overlaps
        ), *sums, formatted_groups, num_group_links


def collect_summaries(result):
    return collect_sorted(result, "doc_id", *COUNT_COLUMNS, "groups", "n_group_links")


def test_query_matches_reference_on_sample_and_edge_cases(
    spark, sample_folder, tmp_path
):
    rows = (
        ROWS
        + collect_sorted(queries.read_table(spark, sample_folder), "doc_id", "text")[
            ::5
        ]
    )
    make_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    expected = [
        (
            *counts,
            formatted_groups and hashlib.sha256(formatted_groups.encode()).hexdigest(),
            num_group_links,
        )
        for *counts, formatted_groups, num_group_links in expected_summaries(
            rows, expected_pair_counts(rows)
        )
    ]
    assert collect_sorted(queries.token_alignments(spark, str(tmp_path))) == sort_rows(
        expected
    )
    assert (-8, 0, 0, 0, 0, 0, 0, "", 0) in expected


@pytest.mark.usefixtures("without_broadcasts")
def test_falls_back_to_join_when_pairs_exceed_broadcast_limit(spark, sides):
    input_df = with_conflicting_columns(make_documents_df(spark, ROWS))
    result = with_link_support(input_df, *sides)
    assert collect_summaries(result) == sort_rows(
        expected_summaries(ROWS, expected_pair_counts(ROWS))
    )
    assert_preserves_columns(
        input_df, result, [*COUNT_COLUMNS, "groups", "n_group_links"]
    )


def test_partial_broadcast_joins_only_rare_pairs(spark, sides):
    rows = [*ROWS, *((1_000 + n, generate_text(150, n)) for n in range(100))]
    counts = expected_pair_counts(rows)
    settings = {BROADCAST_LIMIT_SETTING: str(len(counts) // 2 * alignment._PAIR_BYTES)}
    with session_settings(spark, settings):
        with patch.object(alignment, "salted_join", wraps=salted_join) as join_spy:
            result = with_link_support(
                with_conflicting_columns(make_documents_df(spark, rows)), *sides
            )
        assert collect_summaries(result) == sort_rows(expected_summaries(rows, counts))
    links, rare_pairs, _ = join_spy.call_args.args
    assert len(counts) / 2 <= rare_pairs.count() < len(counts)
    assert links.count() < sum(count for count, _ in counts.values()) / 5


def test_links_missing_from_reference_corpus_have_zero_support(spark, sides):
    reference_rows = [(1, "two spaces and lines")]
    rows = list(enumerate(EDGE_CASE_TEXTS))
    pairs = count_id_pairs(make_documents_df(spark, reference_rows), *sides)
    result = with_link_support(
        with_conflicting_columns(make_documents_df(spark, rows)), *sides, pairs
    )
    assert collect_summaries(result) == sort_rows(
        expected_summaries(rows, expected_pair_counts(reference_rows))
    )


@pytest.mark.parametrize("kind", LinkKind)
def test_links_and_pair_counts_match_reference(spark, sides, kind):
    docs = with_conflicting_columns(make_documents_df(spark, ROWS))
    links = get_token_links(docs, *sides, kind).toArrow()
    expected = Counter(
        (doc_id, *link) for doc_id, text in ROWS for link in expected_links(text, kind)
    )
    assert Counter(zip(*links.to_pydict().values())) == expected
    counts = [
        (*pair, *stats) for pair, stats in expected_pair_counts(ROWS, kind).items()
    ]
    assert collect_sorted(count_id_pairs(docs, *sides, kind)) == sorted(counts)


def test_aligns_large_text_without_truncation(spark, sides):
    passage = generate_text(500, "repeated")
    num_repeats = len(huge_text()) // len(passage)
    docs = make_documents_df(
        spark, [(1, passage), (2, " ".join([passage] * num_repeats))]
    )
    single_counts, repeated_counts = collect_sorted(
        with_alignment(docs, *sides), *COUNT_COLUMNS[:4], "n_group_links"
    )
    assert repeated_counts == tuple(num_repeats * count for count in single_counts)


def test_handles_empty_input_and_null_text(spark, sides):
    assert (
        collect_summaries(with_link_support(make_documents_df(spark, []), *sides)) == []
    )
    result = with_link_support(make_documents_df(spark, [(1, None)]), *sides)
    assert collect_summaries(result) == [(1, 0, 0, 0, 0, 0, 0, "", 0)]


def test_encoding_matches_tokenizer_libraries_on_random_text(sides):
    rng, (tokenizer_a, _, tokenizer_b) = random.Random(0), libraries()
    pool = [
        *map(chr, range(0x600)),
        *[*"the  \n'sll1,.\x1c\x85\xa0\u2003日"] * 60,
        "a" * 70,
    ]
    texts = ["".join(rng.choices(pool, k=rng.randint(1, 40))) for _ in range(10_000)]
    prefixed_texts = pa.array(f" {text}" for text in texts)
    expected_a_ids = (
        tokenizer_a.encode(text, add_special_tokens=False).ids
        for text in prefixed_texts.to_pylist()
    )
    for vocab, expected in zip(sides, (expected_a_ids, tokenizer_b.encode(texts))):
        assert vocab.encode(prefixed_texts).to_pylist() == list(map(packed, expected))


def test_preserves_merge_order_that_differs_from_token_id_order(spark, tmp_path):
    config = json.loads(libraries()[0].to_str())
    config["model"]["merges"].reverse()
    (path := tmp_path / "reversed.json").write_text(json.dumps(config))
    text = f" {generate_text(50, 'merges')}"
    expected = Tokenizer.from_file(str(path)).encode(text, add_special_tokens=False).ids
    assert expected != libraries()[0].encode(text, add_special_tokens=False).ids
    encoded = Vocabulary.byte_level(spark, str(path)).encode(pa.array([text]))
    assert encoded.to_pylist() == [packed(expected)]


def test_rejects_non_byte_level_tokenizer(spark, tmp_path):
    (path := tmp_path / "words.json").write_text('{"decoder": null}')
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.byte_level(spark, str(path))
