"""Weighted PageRank with a proven error bound."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from feedlake.operators.joins import Join, repeated_join, salted_join
from feedlake.sources.scratch import materialize

log = logging.getLogger(__name__)

_MAX_PASSES = 500


def influence(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 0.0009
) -> DataFrame:
    """Compute `num_engagers` and `influence` for each user in `edges`, within relative `tolerance`.

    Up to a scale factor, PageRank solves rank = teleport + inflow, with a uniform teleport term.
    Users with no incoming edges have only that term, so their contributions are added once to
    `base` and only the other users are iterated. Each iteration adjusts the teleport term to
    conserve rank mass, and the range of the residuals bounds every user's relative error.
    """
    edges = materialize(edges, "influence-edges")
    users = materialize(_compute_degrees(edges), "influence-users")
    transitions = salted_join(
        edges, users.withColumnRenamed("fid", "user"), "user"
    ).select(
        "user",
        "author",
        (damping * col("weight") / col("given")).alias("share"),
        (col("num_engagers") > 0).alias("varies"),
    )
    ranks, teleport = _iterate_pagerank(
        materialize(transitions, "influence-flows"), tolerance
    )
    all_ranks = users.join(ranks, "fid", "left").fillna(teleport, "rank")
    total_rank = all_ranks.agg(F.sum("rank")).first()[0]
    return all_ranks.select(
        "fid", "num_engagers", (col("rank") / total_rank).alias("influence")
    )


def _iterate_pagerank(
    transitions: DataFrame, tolerance: float
) -> tuple[DataFrame, float]:
    """Return the converged `rank` of users with incoming edges, and the matching teleport term."""
    base = 1 + F.sum(when(~col("varies"), col("share")).otherwise(0))
    ranks = transitions.groupBy(col("author").alias("fid")).agg(
        base.alias("base"), base.alias("rank")
    )
    teleport = 1.0
    with repeated_join(
        transitions.filter("varies").drop("varies"), "user"
    ) as join_transitions:
        for iteration in range(1, _MAX_PASSES + 1):
            ranks = materialize(
                _update_ranks(ranks, join_transitions, teleport), "influence"
            )
            min_residual, max_residual, mean_residual = ranks.selectExpr(
                "min(residual / base)",
                "max(residual / base)",
                "sum(residual) / sum(base)",
            ).first()
            if mean_residual is None or max(max_residual, 0) - min(
                min_residual, 0
            ) <= tolerance * (teleport - max_residual):
                log.info("influence converged after %d passes", iteration)
                return ranks, teleport
            teleport -= mean_residual
    raise RuntimeError(f"influence has not converged after {_MAX_PASSES} passes")


def _compute_degrees(edges: DataFrame) -> DataFrame:
    endpoints = edges.selectExpr(
        "stack(2, user, weight, 0, author, 0L, 1) AS (fid, given, engagers)"
    )
    return endpoints.groupBy("fid").agg(
        F.sum("given").alias("given"), F.sum("engagers").alias("num_engagers")
    )


def _update_ranks(
    ranks: DataFrame, join_transitions: Join, teleport: float
) -> DataFrame:
    source_ranks = ranks.selectExpr("fid AS user", "rank")
    contributions = join_transitions(source_ranks).selectExpr(
        "author AS fid", "share * rank AS inflow"
    )
    # Union the previous ranks into the aggregation to avoid joining them back afterwards.
    grouped = ranks.unionByName(contributions, allowMissingColumns=True).groupBy("fid")
    rank = teleport * F.sum("base") + coalesce(F.sum("inflow"), lit(0))
    return grouped.agg(
        F.sum("base").alias("base"),
        rank.alias("rank"),
        (rank - F.sum("rank")).alias("residual"),
    )
