from collections import Counter

import pandas as pd
import regex
from pyspark.sql.functions import col, lit

from feedlake.operators.labels import default_rules, label_casts
from feedlake.operators.text_stages import model_stage, with_language, with_token_vector
from feedlake.operators.vector_stages import FeatureModel
from feedlake.plans.features import build_features, run_stage
from feedlake.queries.enrichment import embed_text, user_model_enrichment
from tests.building import (
    HOUR,
    NOON,
    NOON_TAG,
    cast,
    make_df,
    make_model_vector,
    collect_sorted,
    make_vector,
)
from tests.comparing import fetch_sql_rows


def test_text_embedding_is_sum_of_token_vectors(spark, awkward_folder):
    texts = dict(
        fetch_sql_rows("SELECT hash, nullif(text, '<nil>') FROM casts", awkward_folder)
    )
    tokens = {
        cast_hash: regex.findall(r"[\p{L}\p{Nd}]+", (text or "").lower())
        for cast_hash, text in texts.items()
    }
    vocabulary_df = make_df(
        spark, "text string", [(token,) for token in set().union(*tokens.values())]
    )
    token_index = {
        row.text: row.embedding.index(1)
        for row in with_token_vector(vocabulary_df).collect()
    }
    embedded_rows = embed_text(spark, awkward_folder).collect()
    assert sorted(row.hash for row in embedded_rows) == sorted(texts)
    for row in embedded_rows:
        counts = Counter(token_index[token] for token in tokens[row.hash])
        assert row.embedding == [counts[n] for n in range(64)]
        assert row.num_tokens == len(tokens[row.hash])


def test_long_text_tokens_are_distributed_across_all_dimensions(spark):
    text = " ".join(f"w{n}" for n in range(20_000))
    counts = (
        with_token_vector(make_df(spark, "text string", [(text,)])).first().embedding
    )
    assert sum(counts) == 20_000 and 200 < min(counts) and max(counts) < 450


def test_language_detection_accepts_custom_stop_words(spark):
    texts_df = make_df(
        spark, "text string", [("ÉN a",), ("en en, a",), ("ena",), ("a en",)]
    )
    detected_df = with_language(texts_df, {"nl": ["EN"], "hu": ["a", "én"]})
    expected = [("hu", 2), ("nl", 2), ("und", 0), ("hu", 1)]
    assert [(row.lang, row.hits) for row in detected_df.collect()] == expected


def test_custom_model_stage_deduplicates_casts_and_overwrites_window_on_rerun(
    spark, tmp_path
):
    def load_model():
        return lambda casts_pdf: pd.DataFrame(
            {"size": casts_pdf.text.fillna("").str.len() + casts_pdf.fid}
        )

    stage = model_stage(load_model, "size bigint", inputs=["text", "fid"])
    first_batch = [cast("a", text="four"), cast("b", NOON + 2 * HOUR)] * 2
    for rows in (first_batch, [cast("c", text="to")]):
        files = run_stage(make_df(spark, "casts", rows), "sizes", stage, str(tmp_path))
    assert collect_sorted(files.read()) == [
        ("b", 1, "2025-02-01-14"),
        ("c", 3, NOON_TAG),
    ]


def test_example_model_scores_links_and_uppercase_as_promotion(spark, warehouse_of):
    casts = [
        cast("loud", text="BUY NOW! https://shop.test @ann"),
        cast("quiet", text="<nil>"),
    ]
    scored_df = user_model_enrichment(spark, warehouse_of(casts=casts).root)
    (_, promotional_score), (_, null_text_score) = collect_sorted(
        scored_df, "hash", "promotion"
    )
    assert null_text_score == 0 < promotional_score < 1


def test_build_features_overwrites_window_and_supports_partial_model(spark, tmp_path):
    casts_df = make_df(spark, "casts", [cast("a"), cast("b")])
    embeddings_df = make_df(
        spark,
        "cast_embeddings",
        [("a", make_vector(1, 1, 1, 1)), ("b", make_vector(1, 2))],
    )
    for kind in ("topic", "category"):
        model = FeatureModel.load(
            make_df(
                spark, "model_vectors", [make_model_vector(kind, 3, make_vector(1))]
            )
        )
        table = build_features(casts_df, embeddings_df, model, str(tmp_path))
    features = collect_sorted(table.read(), "hash", "category", "topic", "top_score")
    assert features == [("a", 3, None, None), ("b", None, None, None)]
    csv_df = spark.read.csv(str(tmp_path / "features_csv"), header=True)
    assert collect_sorted(csv_df, "hash", "category") == [("a", "3"), ("b", None)]


def test_custom_rule_adds_label_without_affecting_others(spark):
    casts_df = make_df(spark, "casts", [cast("a", text="why?", fid=2), cast("b")])
    tagged_df = casts_df.withColumns({"category": lit(1), "batch_tag": lit(NOON_TAG)})
    rules = default_rules() | {"second_user": col("fid") == 2}
    labels_df = label_casts(tagged_df, make_df(spark, "channels", []), rules)
    assert collect_sorted(labels_df, "hash", "label") == [
        ("a", "question"),
        ("a", "second_user"),
    ]
