"""Mergeable, bounded-size sketches for aggregates that are too costly to compute exactly."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    substring,
    to_date,
)

from feedlake.functions.clock import seconds_between, format_hour_tag, floor_to_window
from feedlake.operators.channels import resolve_channels
from feedlake.operators.engagement import all_events, reaction_events, with_target
from feedlake.sources.store import Table

AUTHOR_SKETCHES = Table(
    "channel_author_summaries",
    "channel string, batch_tag string, num_casts bigint, authors binary",
)

# 2^13 HyperLogLog registers: at most 8 KB per sketch, and a standard error near 1.1%.
_HLL_LG_CONFIG_K = 13
# Quantile rank error is at most the group size divided by this value.
_QUANTILE_ACCURACY = 2_000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def build_author_sketches(casts: DataFrame, channels: DataFrame) -> DataFrame:
    """Compute the exact cast count and a HyperLogLog `authors` sketch per channel and window."""
    window = floor_to_window("ts").alias("window")
    channel_casts = (
        casts.select("hash", "fid", "root_parent_url", window).dropna().distinct()
    )
    per_url = channel_casts.groupBy("root_parent_url", "window").agg(
        count("*").alias("num_casts"),
        hll_sketch_agg("fid", _HLL_LG_CONFIG_K).alias("authors"),
    )
    sketches = resolve_channels(per_url, channels, "root_parent_url")
    return sketches.select(
        "channel", format_hour_tag("window").alias("batch_tag"), "num_casts", "authors"
    )


def estimate_distinct_authors(sketches: DataFrame) -> DataFrame:
    """Return each channel's cast count and estimated distinct authors by window, day and overall."""
    estimate = greatest(hll_sketch_estimate("authors"), lit(1)).alias("approx_authors")
    aggregations = [
        F.sum("num_casts").alias("num_casts"),
        hll_union_agg("authors").alias("authors"),
    ]
    per_window = sketches.withColumnRenamed("batch_tag", "period")
    per_day = per_window.groupBy(
        "channel", substring("period", 1, 10).alias("period")
    ).agg(*aggregations)
    overall = per_day.groupBy("channel", lit("all").alias("period")).agg(*aggregations)
    window_estimates, daily_estimates, overall_estimates = (
        df.select("channel", lit(level).alias("level"), "period", "num_casts", estimate)
        for level, df in (("window", per_window), ("day", per_day), ("all", overall))
    )
    return window_estimates.union(daily_estimates).union(overall_estimates)


def estimate_author_audiences(casts: DataFrame, reactions: DataFrame) -> DataFrame:
    """Estimate distinct users who reacted or replied to each author, excluding self-engagement."""
    events = all_events(casts, reactions).select("hash", col("fid").alias("user"))
    audience_events = with_target(events, casts, "fid").filter(
        col("user") != col("fid")
    )
    estimate = hll_sketch_estimate(hll_sketch_agg("user", _HLL_LG_CONFIG_K))
    return audience_events.groupBy("fid").agg(
        greatest(estimate, lit(1)).alias("approx_audience")
    )


def estimate_reaction_delay_quantiles(
    casts: DataFrame, reactions: DataFrame, channels: DataFrame
) -> DataFrame:
    """Estimate p50, p90 and p99 reaction delays in seconds per channel and reaction kind."""
    channel_casts = casts.dropna(subset="root_parent_url")
    events = reaction_events(reactions).drop("fid")
    matched_events = with_target(
        events, channel_casts, col("ts").alias("posted_at"), "root_parent_url"
    )
    quantiles = percentile_approx(
        seconds_between("posted_at", "ts"),
        list(_QUANTILES.values()),
        _QUANTILE_ACCURACY,
    )
    per_url = matched_events.groupBy("root_parent_url", "kind").agg(
        count("*").alias("num_reactions"), quantiles.alias("quantiles")
    )
    return resolve_channels(per_url, channels, "root_parent_url").select(
        *("channel", "kind", "num_reactions"),
        *(col("quantiles")[index].alias(name) for index, name in enumerate(_QUANTILES)),
    )


def find_heavy_hitter_casts(reactions: DataFrame, share: float = 1 / 500) -> DataFrame:
    """Return all casts with at least `share` of a day's reactions, and none below `share / 2`.

    Each task keeps one frequent-items sketch per day instead of a count for every cast. The error
    bound is deterministic rather than probabilistic: less than `share / 4`.
    """
    dated_reactions = reactions.select(
        "reaction_id", "target_hash", to_date("ts").alias("day")
    )
    k = math.ceil(2 / share)
    max_items_tracked = math.ceil(12 / share)
    per_day = (
        dated_reactions.dropna()
        .distinct()
        .groupBy("day")
        .agg(
            count("*").alias("day_total"),
            expr(f"approx_top_k(target_hash, {k}, {max_items_tracked})").alias(
                "frequent"
            ),
        )
    )
    estimates = per_day.select("day", "day_total", inline("frequent"))
    return estimates.filter(col("count") >= 0.75 * share * col("day_total")).select(
        "day",
        col("item").alias("target_hash"),
        "day_total",
        col("count").alias("approx_reactions"),
    )
