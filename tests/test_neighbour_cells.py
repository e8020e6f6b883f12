"""Test that nearest-neighbour search limits cross-cell probes without losing recall."""

import numpy as np

from feedlake.learning import neighbours
from tests.test_learning import create_embeddings_df, compute_neighbour_recall


def test_probes_per_vector_do_not_increase_at_3x_scale(spark):
    components_sql = ", ".join(f"float(hash(id, {dim}) / 2e9)" for dim in range(16))
    probes_per_vector = []
    for size in (64_000, 192_000):
        embeddings_df = spark.range(size).selectExpr(
            "string(id) AS hash", f"array({components_sql}) embedding"
        )
        probes_per_vector.append(
            neighbours.plan_search(embeddings_df, k=5).visits.count() / size
        )
    assert probes_per_vector[1] <= probes_per_vector[0]


def test_subpartitioning_large_cells_preserves_recall_at_full_reach(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "_MIN_CELLS", 2)
    points = np.random.default_rng(14).normal(size=(9_000, 16))
    assert compute_neighbour_recall(spark, points, reach=1.0) == 1
    members_df = neighbours.plan_search(
        create_embeddings_df(spark, points.tolist()), k=5
    ).members
    assert not members_df.groupBy("cell").count().filter("count > 2000").isEmpty()
