import zlib
from collections import Counter

import pytest
import regex
from pyspark.sql.functions import col

from feedlake.llm import queries
from feedlake.llm.language import (
    identify_language,
    keep_known_languages,
    learn_profiles,
)
from tests.building import make_df, collect_sorted
from tests.llm.brute_force import ngrams
from tests.llm.corpus import (
    SYLLABLES,
    assert_preserves_columns,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

EXAMPLES = [(lang, generate_text(200, n, lang)) for lang in SYLLABLES for n in range(5)]


def train_profiles(spark, examples, **kwargs):
    examples_df = make_df(spark, "lang string, text string", examples).repartition(3)
    return learn_profiles(with_conflicting_columns(examples_df), **kwargs)


def reference_profile(text, size):
    padded = [f" {word} " for word in regex.findall(r"[\p{L}\p{M}]+", text.lower())]
    grams = (
        "".join(gram) for word in padded for n in (1, 2, 3) for gram in ngrams(word, n)
    )
    counts = Counter(gram for gram in grams if gram != " ")
    ranked = sorted(counts, key=lambda gram: (-counts[gram], len(gram), gram))
    return {gram: rank for rank, gram in enumerate(ranked[:size])}


def test_held_out_accuracy_on_sample_corpus(spark, sample_folder):
    langs = dict(
        collect_sorted(queries.read_table(spark, sample_folder), "doc_id", "lang")
    )
    predictions = queries.language_predictions(spark, sample_folder).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(langs)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in predictions
    )
    correct = [
        row.lang_pred == langs[row.doc_id] for row in predictions if row.held_out
    ]
    assert sum(correct) >= 0.98 * len(correct) and all(
        0 < row.score <= 1 for row in predictions
    )


def test_held_out_labels_do_not_leak_into_predictions(spark, tmp_path):
    held_out = [zlib.crc32(b"%d" % id) % 3 == 1 for id in range(30)]
    rows = [
        (id, "bb" if is_held_out else "aa") for id, is_held_out in enumerate(held_out)
    ]
    docs = [(id, lang, generate_text(30, id, lang)) for id, lang in rows]
    docs_df = make_df(spark, "doc_id bigint, lang string, text string", docs)
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    predictions_df = queries.language_predictions(spark, str(tmp_path))
    assert set(collect_sorted(predictions_df, "lang_pred")) == {("aa",)}


def test_edge_cases_match_reference_out_of_place_distance(spark):
    examples = [*EXAMPLES, EXAMPLES[0], (None, "zzz"), ("aa", None), ("dd", "42")]
    lang_profiles = {
        lang: reference_profile(
            " ".join(text or "" for label, text in examples if label == lang), 80
        )
        for lang in SYLLABLES
    }
    rows = [
        *make_edge_case_rows(),
        (9, "42 \u0301"),
        (10, "語"),
        *((11, generate_text(9, 7, label)) for label in lang_profiles),
    ]
    predictions = identify_language(
        make_documents_df(spark, rows), train_profiles(spark, examples, size=80), 50
    )
    assert len(predictions := predictions.collect()) == len(rows)
    for row in predictions:
        if not regex.search(r"\p{L}", row.text or ""):
            assert (row.lang_pred, row.score) == ("und", 0)
            continue
        doc_ranks = reference_profile(row.text, 50)
        distance, lang = min(
            (
                sum(
                    abs(ranks[gram] - doc_ranks[gram]) if gram in ranks else 80
                    for gram in doc_ranks
                ),
                lang,
            )
            for lang, ranks in lang_profiles.items()
        )
        assert (row.lang_pred, row.score) == (
            lang,
            pytest.approx(1 - distance / 80 / len(doc_ranks)),
        )


def test_filters_out_unknown_scripts_and_texts_without_letters(spark):
    texts = [
        generate_text(3, "kept"),
        generate_text(500, "kept", "cc"),
        "これは 日本語 です",
        "1234",
        None,
    ]
    input_df = with_conflicting_columns(
        make_documents_df(spark, list(enumerate(texts)))
    )
    filtered_df = keep_known_languages(input_df, train_profiles(spark, EXAMPLES))
    assert collect_sorted(filtered_df) == collect_sorted(
        input_df.filter(col("doc_id") < 2)
    )
    no_profiles_df = keep_known_languages(
        input_df, train_profiles(spark, [(None, "unlabelled")])
    )
    assert collect_sorted(no_profiles_df) == collect_sorted(
        input_df.filter(col("doc_id") < 3)
    )


def test_handles_empty_inputs_and_preserves_columns(spark):
    input_df = with_conflicting_columns(make_documents_df(spark, [(1, "a")]))
    predictions_df = identify_language(input_df, train_profiles(spark, []))
    assert collect_sorted(predictions_df, "lang_pred", "score") == [("und", 0)]
    assert_preserves_columns(input_df, predictions_df, ["lang_pred", "score"])
    assert (
        identify_language(
            make_documents_df(spark, []), train_profiles(spark, EXAMPLES)
        ).collect()
        == []
    )
