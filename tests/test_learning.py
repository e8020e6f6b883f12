"""Validate models against brute-force results or a time-based holdout, and check for leakage."""

import json
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from feedlake.functions.clock import timestamp_literal
from feedlake.functions.vectors import normalise_rows
from feedlake.learning import clustering, evaluation, outcomes, word_vectors
from feedlake.learning.forecast import forecast_day
from feedlake.learning.neighbours import plan_search, find_similar_casts
from feedlake.learning.suggestions import fit_suggestions, rank_channels
from feedlake.operators.overlap import closest_channels, jaccard
from feedlake.queries import models
from feedlake.queries.definitions import load_definition
from feedlake.sources.warehouse import Warehouse
from tests.building import (
    HOUR,
    cast,
    make_feature_row,
    make_df,
    make_reaction,
    collect_sorted,
    session_settings,
    make_vector,
)
from tests.comparing import run_sql, fetch_sql_rows

BEFORE = models.CUTOFF - HOUR
AFTER = models.CUTOFF


def root_mean_square(values):
    return float(np.sqrt(np.mean(np.square(values))))


def area_under_curve(scores, is_positive):
    ranks = pd.Series(scores).rank().to_numpy()
    is_positive = np.asarray(is_positive)
    return (ranks[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def create_embeddings_df(spark, points):
    return make_df(
        spark, "cast_embeddings", [(str(n), point) for n, point in enumerate(points)]
    )


@pytest.fixture
def model_folder(tmp_path, monkeypatch):
    """Redirect model output to a temporary directory, for tests that run a single query."""
    monkeypatch.setattr(models, "scratch_folder", lambda *_: str(tmp_path))
    return tmp_path


def read_evaluation_report(folder):
    return json.loads((folder / "evaluation.json").read_text())


@pytest.mark.parametrize(
    ("query", "least"),
    [(models.learned_category, 0.65), (models.learned_language, 0.95)],
)
def test_classifiers_meet_minimum_holdout_accuracy(
    spark, sample_folder, model_folder, query, least
):
    predictions = query(spark, sample_folder).toPandas()
    holdout_hashes = fetch_sql_rows(
        f"SELECT DISTINCT hash FROM casts WHERE ts >= '{AFTER}'", sample_folder
    )
    assert sorted(zip(predictions.hash)) == sorted(holdout_hashes)
    labelled = predictions.dropna(subset="label")
    assert predictions.predicted.notna().all()
    accuracy = (labelled.label == labelled.predicted).mean()
    assert accuracy >= least
    assert read_evaluation_report(model_folder) == {"accuracy": pytest.approx(accuracy)}


def test_classifier_learns_and_reports_all_600_labels(
    spark, warehouse_of, model_folder
):
    rows = [(f"h{n}", AFTER if n >= 600 else BEFORE, n % 600) for n in range(1_200)]
    warehouse = warehouse_of(
        casts=[cast(hash, ts, text=f"the word{label}") for hash, ts, label in rows],
        feature_rows=[
            make_feature_row(n, row[0], category=str(row[2]))
            for n, row in enumerate(rows)
        ],
    )
    predictions = models.learned_category(spark, warehouse.root).collect()
    assert all(row.confidence == pytest.approx(11 / (11 + 599)) for row in predictions)
    label_accuracy_df = spark.read.parquet(str(model_folder / "accuracy_by_label"))
    assert collect_sorted(label_accuracy_df) == [
        (label, 1, 1.0) for label in range(600)
    ]


def test_classifiers_handle_any_text_and_ignore_holdout_labels(spark, warehouse_of):
    texts = {"a": "GOAL", "b": "ねこ", "c": None, "d": "42 🙂"}
    warehouse = warehouse_of(
        casts=[cast("x", BEFORE, text="goal"), cast("y", BEFORE, text="ねこ")]
        + [cast(hash, AFTER, text=text) for hash, text in texts.items()],
        feature_rows=[make_feature_row(1, "x", lang="en", category="-7")]
        + [make_feature_row(2, "y", lang="ja", category="5000000000.0")]
        + [
            make_feature_row(3 + n, hash, lang="xx", category="9")
            for n, hash in enumerate(texts)
        ],
    )
    languages = collect_sorted(models.learned_language(spark, warehouse.root))
    assert [row[2] for row in languages] == ["en", "ja", "und", "und"]
    categories = collect_sorted(models.learned_category(spark, warehouse.root))
    assert [row[2] for row in categories] == [-7, 5_000_000_000, -7, -7]


@pytest.mark.parametrize(
    ("query", "answer"),
    [
        (models.learned_category, (None, None, None)),
        (models.learned_language, (None, "und")),
        (models.learned_engagement, (0, 0.0)),
        (models.learned_trending_chance, (False, 0.0)),
    ],
)
def test_models_return_defaults_without_training_data(
    spark, warehouse_of, query, answer
):
    warehouse = warehouse_of(casts=[cast("a", AFTER, text="hello")])
    assert collect_sorted(query(spark, warehouse.root)) == [("a", *answer)]


@pytest.mark.parametrize(
    "query",
    [
        models.learned_channel_suggestions,
        models.learned_topic_clusters,
        models.learned_text_embeddings,
        models.approx_similar_casts,
    ],
)
def test_models_return_no_rows_for_empty_tables(spark, warehouse_of, query):
    assert query(spark, warehouse_of().root).collect() == []


def test_engagement_model_beats_constant_baseline_without_leakage(
    spark, sample_folder, tmp_path
):
    predictions = (
        models.learned_engagement(spark, sample_folder).toPandas().set_index("hash")
    )
    reaction_counts = fetch_sql_rows(
        f"""SELECT hash, count(DISTINCT reaction_id) FROM casts c
            LEFT JOIN reactions r ON target_hash = hash AND r.ts < c.ts + INTERVAL 24 HOUR
            WHERE c.ts >= '{AFTER}' GROUP BY hash""",
        sample_folder,
    )
    assert predictions.actual.to_dict() == dict(reaction_counts)
    actual = np.log1p(predictions.actual)
    predicted = np.log1p(predictions.predicted)
    assert (
        predicted.min() >= 0
        and root_mean_square(predicted - actual) <= 0.85 * actual.std()
    )

    casts, reactions = Warehouse(spark, sample_folder).tables("casts", "reactions")
    before_cutoff = col("ts") < timestamp_literal(AFTER)
    outcomes.train_first_day(
        casts.where(before_cutoff), reactions.where(before_cutoff), AFTER, str(tmp_path)
    )
    leakage_free_df = outcomes.predict_first_day(
        casts.where(~before_cutoff), str(tmp_path)
    )
    expected = pytest.approx(predictions.predicted.to_dict())
    assert dict(collect_sorted(leakage_free_df, "hash", "predicted")) == expected


def test_outcome_models_use_author_history_and_handle_cold_start(spark, warehouse_of):
    popular_fids = range(5)
    train_casts = [cast(f"h{n}", BEFORE - n * HOUR, fid=n % 20) for n in range(200)]
    popular_casts = [row for row in train_casts if row["fid"] in popular_fids]
    reactions = [
        make_reaction(n, row["hash"], row["ts"])
        for n, row in enumerate(popular_casts * 8)
    ]
    boundary_reactions = [
        make_reaction(-1, "new", AFTER + 24 * HOUR),
        make_reaction(-2, "new", BEFORE),
    ]
    holdout_casts = [
        cast("star", AFTER, 0),
        cast("plain", AFTER, 19),
        cast("new", AFTER, 99, text="<nil>"),
    ]
    warehouse = warehouse_of(
        casts=train_casts + holdout_casts * 2,
        reactions=reactions + boundary_reactions * 2,
        trending_casts=[(None,), *((row["hash"],) for row in popular_casts[::2])],
    )
    new, regular, popular = collect_sorted(
        models.learned_engagement(spark, warehouse.root)
    )
    assert (new[1], regular[1]) == (1, 0)
    assert 0 <= regular[2] < 0.5 and 0 <= new[2] < popular[2] == pytest.approx(
        8, rel=0.2
    )
    new, regular, popular = collect_sorted(
        models.learned_trending_chance(spark, warehouse.root)
    )
    assert regular[2] < 0.1 and 0 <= new[2] < popular[2] == pytest.approx(0.5, abs=0.15)


def test_trending_casts_get_higher_probabilities(spark, sample_folder, model_folder):
    predictions_df = models.learned_trending_chance(spark, sample_folder)
    predictions = predictions_df.toPandas()
    auc = area_under_curve(predictions.chance, predictions.trended)
    assert predictions.chance.between(0, 1).all() and auc >= 0.72
    reported_auc = evaluation.area_under_curve(predictions_df)["area_under_curve"]
    assert (
        reported_auc
        == pytest.approx(auc)
        == read_evaluation_report(model_folder)["area_under_curve"]
    )


def test_auc_is_exact_for_small_probabilities_with_ties(spark):
    rng = np.random.default_rng(3)
    trended = rng.random(3_000) < 0.1
    probabilities = (rng.integers(500, size=3_000) + 200 * trended) * 1e-12
    predictions_df = make_df(
        spark, "chance double, trended boolean", list(zip(probabilities, trended))
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        reported_auc = evaluation.area_under_curve(predictions_df)["area_under_curve"]
    assert reported_auc == pytest.approx(
        area_under_curve(probabilities, trended), abs=1e-12
    )


def test_suggestions_exclude_used_channels_and_beat_popularity_baseline(
    spark, sample_folder, model_folder
):
    usage_sql = f"SELECT DISTINCT fid, id, ts < '{AFTER}' FROM casts JOIN channels ON url = parent_url"
    train = defaultdict(set)
    holdout = defaultdict(set)
    suggested = defaultdict(set)
    for fid, channel, before_cutoff in fetch_sql_rows(usage_sql, sample_folder):
        (train if before_cutoff else holdout)[fid].add(channel)
    for row in models.learned_channel_suggestions(spark, sample_folder).collect():
        suggested[row.fid].add(row.channel)
    author_counts = Counter(
        channel for channels in train.values() for channel in channels
    )
    popular = sorted(
        author_counts, key=lambda channel: (-author_counts[channel], channel)
    )
    assert suggested.keys() == train.keys()
    assert all(
        len(suggested[fid] & author_counts.keys() - used) == 5
        for fid, used in train.items()
    )
    baseline = {
        fid: [c for c in popular if c not in used][:5] for fid, used in train.items()
    }
    model_hits, baseline_hits = (
        sum(not holdout[fid].isdisjoint(suggestions[fid]) for fid in train)
        for suggestions in (suggested, baseline)
    )
    assert model_hits >= 1.5 * baseline_hits
    assert read_evaluation_report(model_folder) == {
        "hits": {"model": model_hits, "popularity": baseline_hits}
    }


def create_channel_usage_df(spark, usage):
    return make_df(
        spark,
        "fid bigint, channel string",
        [(fid, c) for fid in usage for c in usage[fid]],
    )


def test_suggestions_match_hand_computed_scores(spark, tmp_path):
    usage_df = create_channel_usage_df(
        spark, {1: "ab", 2: "abc", 3: "cd", 4: "abcde", 5: "e"}
    )
    fit_suggestions(usage_df, str(tmp_path))
    ranked = collect_sorted(
        rank_channels(usage_df, str(tmp_path), 3).where("method = 'model'")
    )
    assert Counter(row[0] for row in ranked) == {1: 3, 2: 2, 3: 3, 5: 3}
    assert [row[2:] for row in ranked if row[0] == 2] == [
        ("d", pytest.approx(4 / 13 + 0.2 / 3), 1),
        ("e", pytest.approx(3 / 13 + 0.2 / 3), 2),
    ]


def test_weak_similarities_to_several_channels_sum_to_top_suggestion(spark, tmp_path):
    # "a" and "b" each have 60 neighbours more similar than "z", but only "z" co-occurs with both.
    usage = {
        fid: [channel, *(f"{channel}{n}" for n in range(60))]
        for fid, channel in enumerate("aaabbb")
    }
    usage |= {6: "az", 7: "az", 8: "bz", 9: "bz", 10: "ab", 11: "ba"}
    usage_df = create_channel_usage_df(spark, usage)
    fit_suggestions(usage_df, str(tmp_path))
    ranked_df = rank_channels(usage_df, str(tmp_path), 1).where(
        "method = 'model' AND fid >= 10"
    )
    score = pytest.approx(2 * 2 / 17 + 0.1 * 4 / 7)
    assert collect_sorted(ranked_df, "fid", "channel", "score") == [
        (10, "z", score),
        (11, "z", score),
    ]


def test_similarity_and_suggestions_scale_to_5000_channels_with_author_skew(
    spark, tmp_path
):
    rng = np.random.default_rng(4)
    names = [f"c{n}" for n in range(5_000)]
    usage = {
        fid: {names[int(5_000 * x**3)] for x in rng.random(4)}
        for fid in range(1, 4_000)
    }
    usage |= {0: set(names[3:]), -1: set(names[:3]), -2: set(names[:3])}
    authors = defaultdict(set)
    for fid, channels in usage.items():
        for channel in channels:
            authors[channel].add(fid)
    usage_df = create_channel_usage_df(spark, usage)
    closest = (
        closest_channels(usage_df, 5, jaccard)
        .toPandas()
        .sort_values("rank")
        .groupby("channel")
    )
    assert (closest.size() == 5).sum() == 5_000
    for channel in names[:10] + names[::250]:
        channel_fids = authors[channel]
        ranked = sorted(
            (-len(channel_fids & fids) / len(channel_fids | fids), c)
            for c, fids in authors.items()
        )
        expected = [
            (other, -neg_score) for neg_score, other in ranked if other != channel
        ][:5]
        actual = closest.get_group(channel)
        assert list(zip(actual.other_channel, actual.closeness)) == expected

    fit_suggestions(usage_df, str(tmp_path))
    ranked = collect_sorted(
        rank_channels(usage_df, str(tmp_path), 5).where("method = 'model'")
    )
    assert Counter(row[0] for row in ranked) == dict.fromkeys(usage, 5) | {0: 3}
    assert not any(row[2] in usage[row[0]] for row in ranked)
    model_tables = (
        spark.read.parquet(f"{tmp_path}/{name}") for name in ("neighbours", "wide_uses")
    )
    assert sum(table.count() for table in model_tables) < 12 * len(usage) + len(names)


def test_suggestions_with_factored_wide_authors_match_brute_force(spark, tmp_path):
    rng = np.random.default_rng(5)
    sizes = [*rng.integers(1, 6, 60), 12, 20, 30, 45]
    usage = {
        fid: {f"c{int(60 * x**2)}" for x in rng.random(n)}
        for fid, n in enumerate(sizes)
    }
    authors = {
        c: {fid for fid in usage if c in usage[fid]}
        for c in set().union(*usage.values())
    }
    max_authors = max(map(len, authors.values()))

    def compute_score(used, candidate):
        similarities = (
            len(authors[c] & authors[candidate]) / (len(authors[c]) + 10) for c in used
        )
        return round(sum(similarities) + 0.1 * len(authors[candidate]) / max_authors, 9)

    fit_suggestions(
        usage_df := create_channel_usage_df(spark, usage), str(tmp_path), wide_author=5
    )
    ranked_df = rank_channels(usage_df, str(tmp_path), 5).where("method = 'model'")
    assert collect_sorted(ranked_df, "fid", "rank", "channel", "score") == [
        (fid, rank, channel, pytest.approx(-neg_score))
        for fid, used in usage.items()
        for rank, (neg_score, channel) in enumerate(
            sorted(
                (-compute_score(used, candidate), candidate)
                for candidate in authors.keys() - used
            )[:5],
            1,
        )
    ]


def test_unconverged_word_vectors_are_not_saved(spark, tmp_path):
    casts = [cast(f"h{n}", text=f"w{n} w{n * n % 97} w{n % 7}") for n in range(200)]
    with pytest.raises(RuntimeError, match="not converged in 2 passes"):
        word_vectors.fit_word_vectors(
            make_df(spark, "casts", casts), f"{tmp_path}/m", 1e-9, 2
        )
    assert not (tmp_path / "m").exists()


def test_forecast_beats_zero_baseline_on_holdout_day(spark, sample_folder):
    predictions = models.learned_channel_forecast(spark, sample_folder).toPandas()
    assert (predictions.groupby("channel").window_start.nunique() == 12).all()
    assert predictions.forecast.min() >= 0
    assert root_mean_square(
        predictions.forecast - predictions.actual
    ) <= 0.85 * root_mean_square(predictions.actual)


def test_forecast_is_robust_to_spike_in_one_channel(spark):
    day = models.FORECAST_DAY
    times = [day - 2 * n * HOUR for n in range(1, 61)]
    posts = [(ts, url) for ts in times for url in "aaaabb"] + [
        (times[7], "b"),
        (day, "b"),
    ] * 900
    casts = [cast(f"h{n}", ts, parent_url=url) for n, (ts, url) in enumerate(posts)]
    channels_df = make_df(spark, "channels", [("a", "a"), ("b", "b")])
    for row in forecast_day(make_df(spark, "casts", casts), channels_df, day).collect():
        assert row.forecast == pytest.approx({"a": 4, "b": 2}[row.channel], rel=0.05)


def test_embedding_models_cover_exactly_the_valid_embeddings(spark, awkward_folder):
    scored_rows = fetch_sql_rows(load_definition("score_features"), awkward_folder)
    valid_hashes = sorted({row[:1] for row in scored_rows})
    assert (
        collect_sorted(models.learned_topic_clusters(spark, awkward_folder), "hash")
        == valid_hashes
    )
    assert collect_sorted(
        models.approx_similar_casts(spark, awkward_folder), "hash"
    ) == sorted(valid_hashes * 5)


def test_topic_clusters_are_compact_and_report_centroid_distances(spark, sample_folder):
    vectors = run_sql(
        "SELECT DISTINCT * FROM cast_embeddings", sample_folder
    ).to_pandas()
    assignments = (
        models.learned_topic_clusters(spark, sample_folder).toPandas().merge(vectors)
    )
    points = normalise_rows(np.stack(assignments.embedding).astype(float))
    centroids = pd.DataFrame(points).groupby(assignments.cluster_id).mean()
    distances = np.linalg.norm(
        points - centroids.loc[assignments.cluster_id].to_numpy(), axis=1
    )
    min_distances = np.linalg.norm(points[:, None] - centroids.to_numpy(), axis=2).min(
        axis=1
    )
    assert len(centroids) == 60 and np.allclose(assignments.distance, distances)
    assert np.isclose(distances, min_distances).mean() >= 0.95
    assert (distances**2).sum() <= 0.38 * ((points - points.mean(axis=0)) ** 2).sum()


def test_clusters_are_independent_of_partitioning(spark, tmp_path):
    embeddings_df = create_embeddings_df(
        spark, np.random.default_rng(10).normal(size=(900, 16)).tolist()
    )
    assignments = []
    for num_partitions in (1, 7):
        path = str(tmp_path / str(num_partitions))
        clustering.fit_topics(embeddings_df.repartition(num_partitions), path, k=4)
        assigned_df = clustering.assign_topics(embeddings_df, path)
        assignments.append(collect_sorted(assigned_df, "hash", "cluster_id"))
    assert assignments[0] == assignments[1]


def test_clustering_raises_when_not_converged(spark, tmp_path):
    embeddings_df = create_embeddings_df(
        spark, np.random.default_rng(11).normal(size=(900, 16)).tolist()
    )
    with pytest.raises(RuntimeError, match="still move"):
        clustering.fit_topics(
            embeddings_df, str(tmp_path / "centres"), k=4, max_passes=1
        )


def test_clustering_handles_fewer_distinct_unit_vectors_than_clusters(spark, tmp_path):
    embeddings_df = create_embeddings_df(
        spark, [make_vector(1), make_vector(2), make_vector(0, 1)]
    ).repartition(3)
    clustering.fit_topics(embeddings_df, str(tmp_path / "centres"))
    first, second, third = collect_sorted(
        clustering.assign_topics(embeddings_df, str(tmp_path / "centres"))
    )
    assert first[1] == second[1] != third[1] and first[2] == third[2] == 0


def compute_neighbour_recall(spark, points, **search_options):
    points = np.asarray(points, np.float32)
    neighbours = find_similar_casts(
        create_embeddings_df(spark, points.tolist()), **search_options
    ).toPandas()
    neighbours = neighbours.astype({"hash": int, "neighbour_hash": int}).sort_values(
        ["hash", "rank"]
    )
    unit_vectors = normalise_rows(points.astype(float))
    cosines = unit_vectors @ unit_vectors.T
    np.fill_diagonal(cosines, -9)
    k = min(5, len(points) - 1)
    assert np.allclose(
        neighbours.similarity,
        cosines[neighbours.hash, neighbours.neighbour_hash],
        0,
        1e-12,
    )
    assert neighbours["rank"].tolist() == list(range(1, k + 1)) * len(points)
    assert not neighbours.duplicated(["hash", "neighbour_hash"]).any()
    assert (neighbours.groupby("hash").similarity.diff().fillna(0) <= 0).all()
    kth_similarity = np.partition(cosines, -k, axis=1)[:, -k]
    return (neighbours.similarity >= kth_similarity[neighbours.hash] - 1e-6).mean()


def test_neighbour_search_has_high_recall_on_random_vectors(spark):
    points = np.random.default_rng(7).normal(size=(8_100, 16))
    assert compute_neighbour_recall(spark, points) >= 0.9


def test_neighbour_search_is_exact_at_full_reach_with_split_cells_and_many_duplicates(
    spark,
):
    points = np.random.default_rng(8).normal(size=(6_300, 16))
    points[:2_100], points[2_100:2_106] = points[0], points[-1]
    assert compute_neighbour_recall(spark, points, reach=1.0, max_task_rows=900) == 1


def test_neighbour_search_handles_fewer_than_k_candidates(spark):
    assert (
        compute_neighbour_recall(
            spark, [make_vector(1), make_vector(-1), make_vector(1, 1)]
        )
        == 1
    )


def test_nearly_collinear_vectors_are_partitioned_into_cells(spark):
    rng = np.random.default_rng(12)
    points = rng.normal(size=16) * rng.uniform(1, 9, size=(1_500, 1))
    assert compute_neighbour_recall(spark, points, max_task_rows=200) == 1


def test_comparisons_per_vector_stay_bounded_at_10x_scale(spark):
    rng = np.random.default_rng(13)
    comparisons_per_vector = []
    subspace = rng.normal(size=(6, 16))
    for size in (4_000, 40_000):
        embeddings_df = create_embeddings_df(
            spark, (rng.normal(size=(size, 6)) @ subspace).tolist()
        )
        members_df, _, probes_df = plan_search(embeddings_df, k=5, max_task_rows=400)
        cell_sizes, probe_counts = (
            Counter(df.select("cell").toPandas().cell) for df in (members_df, probes_df)
        )
        assert cell_sizes.total() == size and max(cell_sizes.values()) <= 400
        total = sum(
            num_rows * (num_rows + probe_counts[cell])
            for cell, num_rows in cell_sizes.items()
        )
        comparisons_per_vector.append(total / size)
    assert comparisons_per_vector[1] < 1.5 * comparisons_per_vector[0]


def test_every_training_word_gets_a_vector_regardless_of_frequency(spark, tmp_path):
    words = [f"w{n}" for n in range(20)]
    casts_df = make_df(
        spark, "casts", [cast(f"h{n}", text=" ".join(words[:n])) for n in range(21)]
    )
    word_vectors.fit_word_vectors(casts_df, str(tmp_path / "model"))
    single_word_df = make_df(
        spark, "casts", [cast(word, text=word) for word in [*words, "unheard"]]
    )
    embeddings = word_vectors.embed_texts(
        single_word_df, str(tmp_path / "model")
    ).collect()
    actual = {row.hash: (row.num_known_words, any(row.embedding)) for row in embeddings}
    assert actual == dict.fromkeys(words, (1, True)) | {"unheard": (0, False)}


def test_same_topic_texts_have_similar_embeddings_without_shared_words(
    spark, warehouse_of
):
    rng = np.random.default_rng(9)
    casts = []
    for n in range(1_500):
        topic, language = n % 5, "ab"[n % 2]
        words = [f"{language}{topic}w{word}" for word in rng.choice(30, 5)]
        words.append(f"{language}the")
        channel = f"u{topic}{n % 3}" if n % 4 else None
        casts.append(cast(f"h{n}", text=" ".join(words), root_parent_url=channel))
    texts = {"one": "a0w1 a0w2", "same": "a0w3 a0w4", "translated": "b0w5 b0w6"}
    texts |= {"other": "a1w1 a1w2", "rare": "unheard", "blank": None}
    warehouse = warehouse_of(
        casts=casts + [cast(hash, text=text) for hash, text in texts.items()]
    )
    embeddings = models.learned_text_embeddings(spark, warehouse.root).collect()
    vectors = {row.hash: np.array(row.embedding) for row in embeddings}
    similarity = {hash: vectors[hash] @ vectors["one"] for hash in texts}
    assert similarity["one"] == pytest.approx(1) and similarity["other"] < 0.1
    assert similarity["same"] > 0.4 and similarity["translated"] > 0.3
    assert vectors["rare"].any() and not vectors["blank"].any()
