"""A common event schema for likes, recasts and replies, and engagement counts per cast.

Engagement is skewed: a single cast can account for a large share of all events. Counts are therefore
aggregated before joining to casts, and row-level lookups of cast columns use a salted join.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count_distinct, count_if, lit, when

from feedlake.functions.clock import (
    ENGAGEMENT_WAIT,
    WINDOW,
    parse_hour_tag,
    timestamp_literal,
    floor_to_window,
)
from feedlake.operators.joins import find_hot_keys, join_dimension, salted_join
from feedlake.operators.ranking import deduplicate
from feedlake.operators.runs import Run, assign_runs

COUNT_COLUMNS = {"reply": "num_replies", "like": "num_likes", "recast": "num_recasts"}
# A run measures the casts in the two-hour window that is this far behind its own window.
MEASUREMENT_LAG = ENGAGEMENT_WAIT + WINDOW


def reaction_events(reactions: DataFrame) -> DataFrame:
    """Convert reactions to events: `event_id`, `kind`, `fid`, `ts` and the target cast's `hash`.

    Duplicate deliveries are not removed; they share the same `event_id`.
    """
    return reactions.filter(col("target_hash").isNotNull()).select(
        col("reaction_id").cast("string").alias("event_id"),
        col("target_hash").alias("hash"),
        *("kind", "fid", "ts"),
    )


def all_events(casts: DataFrame, reactions: DataFrame) -> DataFrame:
    """Union reactions and direct replies, using the schema of `reaction_events`."""
    replies = casts.filter(col("parent_hash").isNotNull()).select(
        concat(lit("cast:"), "hash").alias("event_id"),
        col("parent_hash").alias("hash"),
        lit("reply").alias("kind"),
        *("fid", "ts"),
    )
    return reaction_events(reactions).unionByName(replies)


def with_target(
    events: DataFrame, casts: DataFrame, *columns: Column | str
) -> DataFrame:
    """Deduplicate `events` and inner join them to `columns` of their target casts."""
    hot_keys = find_hot_keys(events, "hash")
    return salted_join(
        events.distinct(), deduplicate(casts, "hash", *columns), "hash", hot=hot_keys
    )


def reactions_per_cast(reactions: DataFrame) -> DataFrame:
    """Count distinct likes and recasts as `num_reactions`, for each `hash` that has any."""
    targeted_reactions = reactions.dropna(subset="target_hash").withColumnRenamed(
        "target_hash", "hash"
    )
    return targeted_reactions.groupBy("hash").agg(
        count_distinct("reaction_id").alias("num_reactions")
    )


def count_by_kind(events: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Count distinct replies, likes and recasts, grouped by target `hash` and `group_cols`."""
    distinct_events = events.select("event_id", "kind", "hash", *group_cols).distinct()
    counts = (
        count_if(col("kind") == kind).alias(name)
        for kind, name in COUNT_COLUMNS.items()
    )
    return distinct_events.groupBy(*distinct_events.columns[2:]).agg(*counts)


def matured_engagement(casts: DataFrame, reactions: DataFrame) -> DataFrame:
    """Count each cast's engagement before `ts_limit`, a cutoff 72 hours after its window ends.

    Events at or after the cutoff are counted in `num_after`.
    """
    # Every cutoff falls on a window boundary, so per-window counts are granular enough.
    window_counts = count_by_kind(
        all_events(casts, reactions), floor_to_window("ts").alias("window")
    )
    cutoff = floor_to_window("ts") + lit(WINDOW + ENGAGEMENT_WAIT)
    cast_cutoffs = deduplicate(casts, "hash", "fid", cutoff.alias("ts_limit"))
    is_before_cutoff = col("window") < col("ts_limit")
    count_cols = COUNT_COLUMNS.values()
    return (
        cast_cutoffs.join(window_counts, "hash", "left")
        .groupBy(*cast_cutoffs.columns)
        .agg(
            *(_sum_if(is_before_cutoff, col(name)).alias(name) for name in count_cols),
            _sum_if(~is_before_cutoff, sum(map(col, count_cols))).alias("num_after"),
        )
    )


def get_due_casts(
    casts: DataFrame, authors: DataFrame, runs: Iterable[Run]
) -> DataFrame:
    """Return `batch_tag` and `hash` of the authors' casts that are 72 to 74 hours old at each run."""
    due_casts = assign_runs(casts, runs, lag=MEASUREMENT_LAG)
    author_casts = join_dimension(
        due_casts, authors.select("fid").distinct(), "fid", "left_semi"
    )
    return author_casts.select("batch_tag", "hash").distinct()


def engagement_at_run(
    due_casts: DataFrame, events: DataFrame, runs: Iterable[Run]
) -> DataFrame:
    """Add engagement counts before the run hour to each row of `get_due_casts`, defaulting to 0."""
    prior_events = events.filter(
        col("ts") < timestamp_literal(max(run.hour for run in runs))
    )
    matched_events = join_dimension(prior_events, due_casts, "hash").filter(
        col("ts") < parse_hour_tag("batch_tag")
    )
    counts = count_by_kind(matched_events, "batch_tag")
    return due_casts.join(counts, ["batch_tag", "hash"], "left").fillna(
        0, list(COUNT_COLUMNS.values())
    )


def _sum_if(condition: Column, value: Column) -> Column:
    return F.sum(when(condition, value).otherwise(0))
