"""Test that each operator processes a 5 MB document without truncation."""

import pytest

from feedlake.llm import (
    language,
    packing,
    quality,
    sentence_pieces,
    simhash,
    substrings,
    toxicity,
)
from feedlake.llm.minhash import with_minhash
from feedlake.llm.queries import BYTE_TOKENIZER, PIECE_MODEL, tokenizer_path
from tests.building import make_df, collect_sorted
from tests.llm import brute_force
from tests.llm.corpus import make_documents_df, huge_text, generate_text

SUFFIX_TEXT = generate_text(60, "ending", "cc")


@pytest.fixture
def huge(spark):
    return make_documents_df(spark, [(2, f"{huge_text()} {SUFFIX_TEXT}")], partitions=1)


def test_simhash_covers_full_text(spark):
    text = f"{huge_text()[:2_000_000]} {'ka ' * 1_000_000}"
    ((fingerprint,),) = collect_sorted(
        simhash.with_simhash(make_documents_df(spark, [(1, text)])), "fingerprint"
    )
    assert fingerprint % 2**64 == brute_force.simhash("ka ka ka ka")


def test_minhash_covers_full_text(spark):
    rows = [
        (num_repeats, f"{'kalamarisito ' * num_repeats}{SUFFIX_TEXT}")
        for num_repeats in (5, 400_000)
    ]
    short_doc, long_doc = collect_sorted(
        with_minhash(make_documents_df(spark, rows)), "fingerprint"
    )
    assert short_doc == long_doc


def test_quality_counts_all_words(huge):
    assert collect_sorted(quality.write_quality_ledger(huge), "n_words") == [(850_060,)]


def test_removes_repeated_passage_at_end_of_text(spark, huge):
    deduplicated = substrings.remove_repeated_passages(
        huge.union(make_documents_df(spark, [(1, SUFFIX_TEXT)]))
    )
    assert collect_sorted(deduplicated, "doc_id", "text") == [
        (1, SUFFIX_TEXT),
        (2, huge_text()),
    ]


def test_detects_toxicity_at_end_of_text(huge):
    model = toxicity.SeverityModel((0, 1), (2.0,), {SUFFIX_TEXT.split()[-1]: 4.0})
    assert collect_sorted(toxicity.with_severity(huge, model), "toxic") == [(True,)]


def test_identifies_language_at_end_of_text(spark):
    examples = make_df(
        spark,
        "text string, lang string",
        [(SUFFIX_TEXT, "cc"), (generate_text(60, 0), "aa")],
    )
    docs = make_documents_df(spark, [(1, f"{'1234 ' * 1_000_000}{SUFFIX_TEXT}")])
    predictions = language.identify_language(docs, language.learn_profiles(examples))
    assert collect_sorted(predictions, "lang_pred") == [("cc",)]


def test_sentencepiece_round_trips_full_text(spark, huge):
    model = sentence_pieces.PieceModel.load(spark, tokenizer_path(PIECE_MODEL))
    assert sentence_pieces.round_trip(huge, model).filter("decoded = text").count() == 1


def test_packing_preserves_trailing_tokens(spark, huge):
    docs = huge.union(make_documents_df(spark, [(1, f" {SUFFIX_TEXT}")]))
    pieces = packing.split_into_pieces(docs, tokenizer_path(BYTE_TOKENIZER))
    (_, _, suffix_ids), *_, (_, last_piece_index, last_piece_ids) = collect_sorted(
        pieces, "doc_id", "piece", "ids"
    )
    assert last_piece_index > 400 and last_piece_ids.endswith(suffix_ids)
