"""Resolve reply threads of arbitrary depth using pointer jumping.

Each iteration doubles the distance from every unresolved reply to its known ancestor, so a thread
of depth n takes log2(n) iterations. Resolved replies drop out, most in the first iteration or two.
"""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from feedlake.operators.engagement import reactions_per_cast
from feedlake.operators.joins import find_hot_keys, salted_join
from feedlake.operators.ranking import deduplicate
from feedlake.sources.scratch import materialize


def find_thread_roots(casts: DataFrame) -> DataFrame:
    """Return each cast's thread root, the root's author, and the cast's depth in the thread.

    `is_orphan` is true if the root references a missing parent. Casts whose parent links lead to a
    cycle get nulls.
    """
    ancestor_tables = _build_ancestor_tables(casts)
    resolved = _union(df.filter("at_root") for df in ancestor_tables)
    roots = resolved.selectExpr(
        "hash", "above AS root_hash", "root_fid", "depth", "is_orphan"
    )
    return roots.unionByName(
        _find_cyclic_casts(ancestor_tables), allowMissingColumns=True
    )


def compute_subtree_engagement(casts: DataFrame, reactions: DataFrame) -> DataFrame:
    """Return the subtree size, height, last activity and reaction count of each cast with replies.

    Avoids building all cast-ancestor pairs. Totals over the next 2^k levels are propagated to the
    ancestor 2^k links up, which doubles the levels covered and adds at most one row per cast.
    """
    ancestor_tables = _build_ancestor_tables(casts)
    reaction_counts = materialize(reactions_per_cast(reactions), "reaction-counts")
    own_reactions = coalesce("num_reactions", lit(0))
    links = (
        ancestor_tables[0]
        .filter(col("depth") == 1)
        .join(_find_cyclic_casts(ancestor_tables), "hash", "left_anti")
    )
    replies = links.join(reaction_counts, "hash", "left").select(
        col("above").alias("hash"),
        *(lit(1).alias(name) for name in ("num_replies", "num_descendants", "height")),
        col("ts").alias("last_ts"),
        own_reactions.alias("total_reactions"),
    )
    subtotals = materialize(_aggregate_subtree_totals(replies), "subtrees")
    for power, ancestors in enumerate(ancestor_tables[:-1]):
        jumps = ancestors.filter(col("depth") == 2**power).select(
            "hash", "above", "depth"
        )
        subtotals = subtotals.union(
            materialize(
                _aggregate_subtree_totals(_propagate_to_ancestors(subtotals, jumps)),
                "subtrees",
            )
        )
    updated_columns = {"total_reactions": col("total_reactions") + own_reactions}
    return (
        _aggregate_subtree_totals(subtotals)
        .join(reaction_counts, "hash", "left")
        .withColumns(updated_columns)
        .drop("num_reactions")
    )


def _build_ancestor_tables(casts: DataFrame) -> list[DataFrame]:
    """Return one table per iteration k, mapping each remaining cast to its ancestor in `above`.

    The ancestor is `depth` links up: the thread root if `at_root`, otherwise exactly 2^k links up.
    """
    ancestor_tables = [materialize(_get_parent_links(casts), "threads")]
    num_unresolved = ancestor_tables[0].filter(~col("at_root")).count()
    while num_unresolved:
        ancestor_tables.append(
            materialize(_jump_pointers(ancestor_tables, num_unresolved), "threads")
        )
        previous_count = num_unresolved
        num_unresolved = ancestor_tables[-1].filter(~col("at_root")).count()
        if num_unresolved == previous_count:
            # The shallowest reply with a root always resolves, so the remaining ones have no root.
            break
    return ancestor_tables


def _get_parent_links(casts: DataFrame) -> DataFrame:
    has_parent = col("parent_hash").isNotNull()
    parents = deduplicate(
        casts, "hash", col("fid").alias("parent_fid"), has_parent.alias("goes_on")
    )
    replies = casts.filter(has_parent).select("hash", "fid", "ts", "parent_hash")
    linked = salted_join(
        replies.distinct(),
        parents.withColumnRenamed("hash", "parent_hash"),
        "parent_hash",
        "left",
        hot=find_hot_keys(replies, "parent_hash"),
    )
    top_level_casts = deduplicate(casts.filter(~has_parent), "hash", "fid", "ts")
    is_root = col("goes_on").isNull()
    return linked.unionByName(top_level_casts, allowMissingColumns=True).select(
        "hash",
        "ts",
        when(is_root, col("hash")).otherwise(col("parent_hash")).alias("above"),
        (~is_root).cast("int").alias("depth"),
        (is_root | ~col("goes_on")).alias("at_root"),
        when(is_root, col("fid")).otherwise(col("parent_fid")).alias("root_fid"),
        (is_root & has_parent).alias("is_orphan"),
    )


def _jump_pointers(ancestor_tables: list[DataFrame], num_unresolved: int) -> DataFrame:
    """Advance each unresolved cast's pointer to its ancestor's furthest known ancestor."""
    unresolved = ancestor_tables[-1].filter(~col("at_root"))
    pointers = unresolved.selectExpr("hash", "above AS via", "depth AS so_far")
    ancestors = _union(
        [*(df.filter("at_root") for df in ancestor_tables[:-1]), ancestor_tables[-1]]
    )
    hot_keys = find_hot_keys(pointers, "via", num_unresolved)
    joined = salted_join(
        pointers, ancestors.withColumnRenamed("hash", "via"), "via", hot=hot_keys
    )
    return joined.withColumn("depth", col("so_far") + col("depth")).drop(
        "via", "so_far"
    )


def _propagate_to_ancestors(subtotals: DataFrame, jumps: DataFrame) -> DataFrame:
    """Re-key each cast's subtree totals to its ancestor `depth` links up."""
    height = col("height") + col("depth")
    updated_columns = {"hash": col("above"), "num_replies": lit(0), "height": height}
    return subtotals.join(jumps, "hash").withColumns(updated_columns)


def _aggregate_subtree_totals(subtotals: DataFrame) -> DataFrame:
    return subtotals.groupBy("hash").agg(
        F.sum("num_replies").alias("num_replies"),
        F.sum("num_descendants").alias("num_descendants"),
        F.max("height").alias("height"),
        F.max("last_ts").alias("last_ts"),
        F.sum("total_reactions").alias("total_reactions"),
    )


def _find_cyclic_casts(ancestor_tables: list[DataFrame]) -> DataFrame:
    return ancestor_tables[-1].filter(~col("at_root")).select("hash")


def _union(tables: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, (table.drop("ts") for table in tables))
