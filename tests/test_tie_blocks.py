"""Verify that edge blocks select the same communities as per-edge rows with far less shuffling."""

import random

from pyspark.sql import functions as F
from pyspark.sql.functions import col

from feedlake.graph import communities, tie_blocks
from tests.building import make_df, collect_sorted
from tests.measuring import count_shuffled_rows


def test_blockwise_community_selection_matches_per_edge_selection(spark, monkeypatch):
    monkeypatch.setattr(tie_blocks, "_MAX_BLOCK_TIES", 30_000)
    rng, users = random.Random(7), range(4_000)
    edges = [(*rng.sample(users, 2), rng.randint(1, 3)) for _ in range(60_000)]
    edges += [(user, -1, 9) for user in users]
    adjacency_df = communities._build_adjacency(
        make_df(spark, "user bigint, author bigint, weight bigint", edges)
    )
    degrees_df = adjacency_df.groupBy("fid").agg(F.sum("strength").alias("degree"))
    total_degree, max_degree = degrees_df.selectExpr(
        "sum(degree)", "max(degree)"
    ).first()
    self_loops_df = degrees_df.selectExpr(
        "fid", "fid AS neighbour", "0L AS strength", "degree"
    )
    adjacency_df = spark.createDataFrame(
        adjacency_df.join(degrees_df, "fid").unionByName(self_loops_df).toArrow()
    )
    membership_df = communities._get_neighbour_communities(
        degrees_df.withColumn("community", col("fid") % 300), 0
    )
    membership_df = spark.createDataFrame(membership_df.toArrow())
    candidates_df = communities._get_candidate_communities(
        adjacency_df.join(membership_df, "neighbour")
    )
    expected_df = communities._select_best_community(candidates_df, total_degree)
    with tie_blocks.in_blocks(adjacency_df) as join_edge_blocks:
        actual_df = communities._select_best_community(
            join_edge_blocks(membership_df).shortlist(total_degree), total_degree
        )
        assert (
            collect_sorted(actual_df) == collect_sorted(expected_df)
            and max_degree > tie_blocks._HUB_DEGREE
        )
        assert count_shuffled_rows(actual_df) < adjacency_df.count() / 10
