"""Graph connectivity: mutual-engagement components and hop distances from source accounts."""

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from feedlake.graph.edges import symmetrise_edges
from feedlake.operators.joins import HotKeys, find_hot_keys, repeated_join, salted_join
from feedlake.sources.scratch import materialize

# Pointer jumping, combined with reusing the hash seed for a few consecutive passes, contracts a
# social graph in about three passes instead of nine.
_POINTER_JUMPS = 2
_PASSES_PER_HASH = 3
_LAYERS_PER_MERGE = 16


def find_mutual_groups(edges: DataFrame) -> DataFrame:
    """Find the connected components formed by partners: users who engage with each other."""
    pair_cols = [
        least("user", "author").alias("low"),
        greatest("user", "author").alias("high"),
    ]
    mutual_edges = (
        edges.groupBy(*pair_cols).count().filter(col("count") == 2).drop("count")
    )
    mutual_edges = materialize(mutual_edges, "partners")
    degrees = (
        symmetrise_edges(mutual_edges, "low", "high")
        .groupBy("fid")
        .agg(count("*").alias("num_partners"))
    )
    members = materialize(
        connected_components(mutual_edges).join(degrees, "fid"), "groups"
    )
    groups = members.groupBy("component").agg(
        F.min("fid").alias("group_fid"), count("*").alias("group_size")
    )
    joined = salted_join(members, groups, "component")
    return joined.select("fid", "group_fid", "group_size", "num_partners")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `fid` and `component` for each node of an undirected (`low`, `high`) edge list.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). In each pass every node merges
    into the node with the lowest hash among itself and its neighbours. The graph shrinks by a
    constant factor each time, so even one long chain takes only a logarithmic number of passes.
    """
    return _find_components_recursive(edges, edges.count(), level=0)


def shortest_hops_from(sources: DataFrame, edges: DataFrame) -> DataFrame:
    """Find the minimum `hops` from any source by breadth-first search from authors to engagers.

    `via_fid` is the user's predecessor on a shortest path; ties go to the lowest fid.
    """
    edges = materialize(edges.select(col("user").alias("fid"), "author"), "reach-edges")
    start_nodes = sources.selectExpr(
        "fid", "0 AS hops", "CAST(NULL AS bigint) AS via_fid"
    ).distinct()
    visited = frontier = materialize(start_nodes, "reach")
    with repeated_join(edges, "author") as join_engagers:
        for hops in itertools.count(1):
            engagers = join_engagers(frontier.selectExpr("fid AS author")).groupBy(
                "fid"
            )
            candidates = engagers.agg(
                lit(hops).alias("hops"), F.min("author").alias("via_fid")
            )
            frontier = materialize(
                candidates.join(visited, "fid", "left_anti"), "reach"
            )
            if frontier.isEmpty():
                return visited
            visited = visited.union(frontier)
            if hops % _LAYERS_PER_MERGE == 0:
                visited = materialize(visited, "reach")


def _find_components_recursive(
    edges: DataFrame, num_edges: int, level: int
) -> DataFrame:
    leaders = materialize(
        _select_leaders(edges, seed=level // _PASSES_PER_HASH), "leaders"
    )
    for _ in range(_POINTER_JUMPS):
        leaders = materialize(
            _relabel_components(leaders, leaders, num_edges), "leaders"
        )
    hot_keys = find_hot_keys(symmetrise_edges(edges, "low", "high"), "fid", num_edges)
    contracted = materialize(_contract_edges(edges, leaders, hot_keys), "contracted")
    if not (num_remaining := contracted.count()):
        return leaders
    return _relabel_components(
        leaders,
        _find_components_recursive(contracted, num_remaining, level + 1),
        num_edges,
    )


def _relabel_components(
    members: DataFrame, mapping: DataFrame, num_edges: int
) -> DataFrame:
    """Replace each member's component label using `mapping`, keeping unmapped labels."""
    hot_keys = find_hot_keys(members, "component", num_edges)
    joined = salted_join(
        members, mapping.toDF("component", "next"), "component", "left", hot_keys
    )
    return joined.select("fid", coalesce("next", "component").alias("component"))


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    node_hash = xxhash64("fid", lit(seed))
    neighbour_hash = xxhash64("neighbour", lit(seed))
    candidate = when(node_hash <= neighbour_hash, col("fid")).otherwise(
        col("neighbour")
    )
    leader = min_by(candidate, least(node_hash, neighbour_hash)).alias("component")
    return symmetrise_edges(edges, "low", "high").groupBy("fid").agg(leader)


def _contract_edges(
    edges: DataFrame, leaders: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Replace each endpoint with its leader, then drop self-loops and duplicate edges."""
    for endpoint in ("low", "high"):
        edges = salted_join(
            edges, leaders.toDF(endpoint, f"{endpoint}_leader"), endpoint, hot=hot_keys
        )
    leader_cols = ("low_leader", "high_leader")
    relabelled = edges.select(
        least(*leader_cols).alias("low"), greatest(*leader_cols).alias("high")
    )
    return relabelled.filter(col("low") != col("high")).distinct()
