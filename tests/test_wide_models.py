"""Tests for custom models of any dimension, nearest-centroid search at scale, and model migration."""

import os
import uuid
import zlib
from unittest.mock import patch

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import array, coalesce, expr, lit, regexp_count

from feedlake.functions.vectors import normalise_rows
from feedlake.operators.centre_join import CentreTable, find_candidate_cells
from feedlake.operators.tensor_stages import embedding_stage, scoring_stage
from feedlake.operators.vector_stages import (
    FeatureModel,
    with_nearest,
    with_features_from_embedding,
)
from feedlake.plans.casts_job import CastsJob
from feedlake.plans.migration import migrate_embeddings, migrated_model
from feedlake.plans.tables import CAST_ASSIGNMENTS, CAST_EMBEDDINGS, MODEL_CENTROIDS
from feedlake.queries.enrichment import embedding_model_migration, score_features
from feedlake.sources.store import Store, Transaction
from tests.building import HOUR, NOON, cast, make_df, make_model_vector, collect_sorted

EMBEDDING_DIM = 384
LAYER_WEIGHTS = np.random.default_rng(0).normal(
    size=(EMBEDDING_DIM, 8)
), np.random.default_rng(1).random((8, 2))


def load_word_model():
    """Return a model that embeds text by summing a deterministic random vector per word."""

    def embed(texts):
        seeds_by_text = (
            [zlib.crc32(word.encode()) for word in text.split()] for text in texts
        )
        word_vectors = (
            [np.random.default_rng(seed).normal(size=EMBEDDING_DIM) for seed in seeds]
            for seeds in seeds_by_text
        )
        return np.array(
            [sum(vectors, np.zeros(EMBEDDING_DIM)) for vectors in word_vectors],
            np.float32,
        )

    return embed


def load_network():
    return (
        lambda embeddings: np.tanh(embeddings @ LAYER_WEIGHTS[0] / 20)
        @ LAYER_WEIGHTS[1]
    )


def build_model_vectors(kind, matrix):
    return [
        make_model_vector(kind, code, weights, bias=code)
        for code, weights in enumerate(matrix)
    ]


def letter_counts(casts):
    counts = (regexp_count(coalesce("text", lit("")), lit(letter)) for letter in "abc")
    return casts.withColumn("embedding", array(*counts).cast("array<float>"))


def test_high_dimensional_model_scores_category_and_topic_match_numpy(
    spark, warehouse_of, store
):
    texts = ["sun", "sun sun moon", "moon moon rain", "rain", "a b c d e sun", ""]
    embed = load_word_model()
    embeddings = embed(texts).astype(float)
    centroids = embed(["sun", "moon", "rain"])
    weights = (
        np.random.default_rng(2).normal(size=(3, EMBEDDING_DIM)).astype(np.float32)
    )
    centroid_rows = build_model_vectors(
        "category", centroids[:2]
    ) + build_model_vectors("topic", centroids[::-1])
    casts = [cast(f"h{n}", text=text or None) for n, text in enumerate(texts)]
    warehouse = warehouse_of(
        casts=[*casts, cast("next", NOON + 2 * HOUR, text="sun")],
        model_vectors=centroid_rows + build_model_vectors("score", weights),
    )
    job_options = {
        "embedder": embedding_stage(load_word_model, 4),
        "feature_table": "wide_features",
    }
    assert CastsJob(warehouse, store, 1, **job_options).run(NOON)
    features_pdf = spark.table("wide_features").orderBy("hash").toPandas()
    similarities = (
        normalise_rows(embeddings) @ normalise_rows(centroids.astype(float)).T
    )
    scores = embeddings @ weights.T
    assert np.array_equal(np.stack(features_pdf.embedding), embeddings)
    assert np.allclose(
        pd.DataFrame(list(features_pdf.scores)).sort_index(axis=1), scores + range(3)
    )
    assert list(features_pdf.top_score) == [
        f"score{code}" for code in (scores + range(3)).argmax(axis=1)
    ]
    assert np.allclose(
        features_pdf.category_similarity[:5], similarities[:5, :2].max(axis=1)
    )
    assert np.allclose(features_pdf.topic_similarity[:5], similarities[:5].max(axis=1))
    assert list(features_pdf.category.fillna(-1)) == [0, 0, 1, -1, -1, -1]
    assert list(features_pdf.topic.fillna(-1)) == [2, 2, 1, 0, -1, -1]

    # The next run uses a custom scorer and a new stage, whose column is added to the table schema.
    job_options["scorer"] = scoring_stage(load_network, EMBEDDING_DIM, ["calm", "wild"])
    job_options["text_stages"] = [lambda casts: casts.withColumn("spam", lit(0.25))]
    assert CastsJob(warehouse, store, 1, **job_options).run(NOON + 2 * HOUR)
    *earlier_rows, latest_row = spark.table("wide_features").orderBy("hash").collect()
    assert {row.spam for row in earlier_rows} == {None} and (
        latest_row.spam,
        latest_row.lang,
    ) == (0.25, None)
    assert latest_row.scores == pytest.approx(
        dict(zip(["calm", "wild"], load_network()(embeddings[0])))
    )


def test_model_is_loaded_once_per_worker_not_per_task(spark, tmp_path):
    def load_model():
        (tmp_path / f"{os.getpid()}.{uuid.uuid4().hex}").touch()
        return lambda texts, normalise=False: [
            [len(text), len(texts)] for text in texts
        ]

    texts_df = spark.range(0, 800, numPartitions=80).selectExpr(
        "repeat('x', int(id)) AS text"
    )
    embeddings = np.array(
        collect_sorted(embedding_stage(load_model, batch_size=4)(texts_df), "embedding")
    )[:, 0]
    assert embeddings[:, 0].tolist() == list(range(800)) and embeddings[:, 1].max() == 4
    worker_pids = [path.stem for path in tmp_path.iterdir()]
    assert len(worker_pids) == len(set(worker_pids)) < 80


def test_scorer_skips_null_and_non_finite_embeddings(spark, warehouse_of):
    ones = [1.0] * EMBEDDING_DIM
    invalid_embeddings = (
        [value, *[1.0] * (EMBEDDING_DIM - 1)] for value in (None, float("nan"))
    )
    rows = [("a", ones), ("b", None), *zip("cd", invalid_embeddings)]
    scorer = scoring_stage(load_network, EMBEDDING_DIM, ["calm", "wild"])
    scored_df = scorer(make_df(spark, "cast_embeddings", rows).coalesce(1))
    assert collect_sorted(
        scored_df.dropna(subset=["scores", "top_score"], how="all"), "hash"
    ) == [("a",)]
    low_dim_vectors = build_model_vectors("score", np.ones((1, 16)))
    warehouse_dir = warehouse_of(
        cast_embeddings=rows, model_vectors=low_dim_vectors
    ).root
    features_df = score_features(spark, warehouse_dir, scorer)
    assert [row[2] for row in collect_sorted(features_df)] == pytest.approx(
        load_network()(np.array(ones))
    )


def test_dimension_mismatch_raises_instead_of_returning_nulls(spark):
    low_dim_df = make_df(spark, "cast_embeddings", [("a", [1.0] * 32)])
    vectors_df = make_df(
        spark,
        "model_vectors",
        build_model_vectors("category", np.ones((1, EMBEDDING_DIM))),
    )
    with pytest.raises(Exception, match="width 32 meets a model of width 384"):
        with_features_from_embedding(
            low_dim_df, FeatureModel.load(vectors_df)
        ).collect()
    with pytest.raises(Exception, match="width 32 meets a model of width 384"):
        scoring_stage(load_network, EMBEDDING_DIM, ["calm", "wild"])(
            low_dim_df
        ).collect()
    mixed_dim_df = vectors_df.union(
        make_df(spark, "model_vectors", build_model_vectors("topic", np.ones((1, 3))))
    )
    for limit in (0, 9):
        with pytest.raises(ValueError, match="differ in width"):
            FeatureModel.load(mixed_dim_df, max_plan_vectors=limit)


def assert_nearest(actual, embeddings, centroids):
    similarities = (
        normalise_rows(embeddings.astype(float))
        @ normalise_rows(centroids.astype(float)).T
    )
    max_similarities = similarities.max(axis=1)
    expected_codes = (similarities >= max_similarities[:, None] - 1e-14).argmax(axis=1)
    assert actual == [
        (n, expected_codes[n], pytest.approx(max_similarities[n]))
        for n in range(len(embeddings))
    ]


def test_fifty_thousand_centroids_use_table_lookup_and_match_brute_force(spark):
    rng = np.random.default_rng(3)
    cluster_means = rng.normal(size=(60, 24))
    centroids, embeddings = (
        (cluster_means[rng.integers(60, size=n)] + rng.normal(0, 0.2, (n, 24))).astype(
            np.float32
        )
        for n in (50_000, 600)
    )
    embeddings[:50], centroids[-1] = rng.normal(size=(50, 24)), centroids[7]
    embeddings[50] = 2 * centroids[7]
    model = FeatureModel.load(
        make_df(spark, "model_vectors", build_model_vectors("topic", centroids)), 0
    )
    assert model.vectors == () and model.tables.keys() == {"topic"}
    embeddings_df = make_df(
        spark, "n bigint, embedding array<float>", [*enumerate(embeddings), (600, None)]
    )
    assigned_df = with_nearest(embeddings_df, model, "category", "topic")
    *actual, null_row = collect_sorted(assigned_df, "n", "topic", "topic_similarity")
    assert_nearest(actual, embeddings, centroids)
    assert actual[50][1] == 7 and null_row == (600, None, None)

    table = model.tables["topic"]
    unit_vectors = normalise_rows(embeddings.astype(float))
    nearest_cells = (unit_vectors @ table.pivots.T).argmax(axis=1)
    max_similarities = np.array(actual)[:, 2]
    assert (
        find_candidate_cells(
            unit_vectors, nearest_cells, max_similarities, table.pivots, table.radii
        )[50:].mean()
        < 0.05
    )


def test_skewed_cells_are_split_into_blocks_and_ties_resolve_to_lowest_code(spark):
    rng = np.random.default_rng(4)
    centroids, embeddings = (
        rng.choice([-2.0, -1.0, 1.0, 2.0], (n, 3)) for n in (200, 300)
    )
    centroids[100:], embeddings[200:] = centroids[99], embeddings[0]
    table = CentreTable.build(
        make_df(spark, "model_vectors", build_model_vectors("topic", centroids)), 3, 16
    )
    embeddings_df = make_df(
        spark, "n bigint, embedding array<float>", list(enumerate(embeddings))
    )
    assert_nearest(
        collect_sorted(table.with_nearest(embeddings_df, "best"), "n", "best.*"),
        embeddings,
        centroids,
    )


def test_migration_is_atomic_and_matches_hand_computed_values(
    spark, store, warehouse_of
):
    texts = {
        "p": "aa",
        "q": "aab",
        "r": "bbbb",
        "s": "bb",
        "t": "c",
        "u": None,
        "v": "",
    }
    casts = make_df(
        spark,
        "casts",
        [cast(cast_hash, text=text) for cast_hash, text in texts.items()] * 2,
    )
    labels = [
        ("p", 1, None),
        ("q", 1, None),
        ("r", 2, None),
        ("u", 3, 9),
        ("gone", 4, 4),
    ]
    store.seed(
        CAST_ASSIGNMENTS,
        make_df(spark, "hash string, category bigint, topic bigint", labels),
    )
    with patch.object(Transaction, "finish", side_effect=InterruptedError):
        with pytest.raises(InterruptedError):
            migrate_embeddings(store, casts, "letters", letter_counts)
    store = Store(spark, store.root)
    assert collect_sorted(
        store.read(CAST_ASSIGNMENTS), "hash", "category", "topic"
    ) == sorted(labels)
    assert not store.has(MODEL_CENTROIDS) and not store.has(CAST_EMBEDDINGS)

    for _ in range(2):
        migrate_embeddings(store, casts, "letters", letter_counts)
    expected_centroids = [("category", 1, [2, 0.5, 0]), ("category", 2, [0, 4, 0])]
    assert (collect_sorted(store.read(MODEL_CENTROIDS)), store.version) == (
        expected_centroids,
        2,
    )
    columns = (
        "hash",
        "old_category",
        "category",
        "category_similarity",
        "topic_similarity",
    )
    assert collect_sorted(store.read(CAST_ASSIGNMENTS), *columns) == [
        ("p", 1, 1, pytest.approx(2 / 4.25**0.5), None),
        ("q", 1, 1, pytest.approx(4.5 / 21.25**0.5), None),
        ("r", 2, 2, 1, None),
        ("s", None, 2, 1, None),
        ("t", None, None, 0, None),
        ("u", 3, None, None, None),
        ("v", None, None, None, None),
    ]
    next_warehouse = warehouse_of(casts=[cast("w", text="abbb")])
    job = CastsJob(
        next_warehouse, store, 1, embedder=letter_counts, model=migrated_model(store)
    )
    assert job.run(NOON) and collect_sorted(job.features().read(), "category") == [(2,)]


def test_migration_rejects_mixed_dimensions_and_handles_empty_input(
    spark, store, warehouse_of
):
    def with_ragged_embeddings(casts):
        return casts.withColumn("embedding", expr("array_repeat(1F, length(text))"))

    casts = make_df(spark, "casts", [cast("a", text="x"), cast("b", text="xy")])
    with pytest.raises(ValueError, match="differ in width: 1 and 2"):
        migrate_embeddings(store, casts, "ragged", with_ragged_embeddings)
    assert collect_sorted(embedding_model_migration(spark, warehouse_of().root)) == []
