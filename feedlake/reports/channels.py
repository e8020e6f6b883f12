"""Reports on channel activity, category distribution and author overlap."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    lit,
    row_number,
    struct,
    try_divide,
)

from feedlake.functions.clock import (
    WINDOW_HOURS,
    hours_since_epoch,
    format_hour_tag,
    floor_to_window,
)
from feedlake.operators.channels import (
    channel_activity,
    resolve_channels,
    with_all_channels,
)
from feedlake.operators.feature_files import (
    category_activity,
    coerce_rows,
    latest_features,
)
from feedlake.operators.joins import salted_join
from feedlake.operators.overlap import closest_channels, jaccard
from feedlake.operators.ranking import deduplicate

_BASELINE_HOURS = 24


def detect_activity_spikes(
    casts: DataFrame, channels: DataFrame, factor: int = 3, min_casts: int = 5
) -> DataFrame:
    """Flag windows with at least `factor` times the channel's trailing 24-hour mean cast count."""
    counts = channel_activity(
        casts, channels, floor_to_window("ts").alias("window_start")
    )
    ordered_window = Window.partitionBy("channel").orderBy(
        hours_since_epoch("window_start")
    )
    baseline_window = ordered_window.rangeBetween(-_BASELINE_HOURS, -1)
    prior_casts = coalesce(F.sum("num_casts").over(baseline_window), lit(0))
    daily_rate = col("num_casts") * (_BASELINE_HOURS // WINDOW_HOURS)
    is_spike = (col("num_casts") >= min_casts) & (
        daily_rate >= factor * col("prior_casts")
    )
    with_baseline = counts.select(
        "channel", "window_start", "num_casts", prior_casts.alias("prior_casts")
    )
    ratio = try_divide(daily_rate, "prior_casts")
    return with_baseline.withColumns({"ratio": ratio, "is_spike": is_spike})


def category_mix(
    casts: DataFrame, channels: DataFrame, feature_rows: DataFrame
) -> DataFrame:
    """Count categorised casts, including replies, by channel and category, with share and rank."""
    categories = latest_features(feature_rows, "category").dropna()
    channel_casts = deduplicate(
        casts.dropna(subset="root_parent_url"), "hash", "root_parent_url"
    )
    per_url = (
        channel_casts.join(categories, "hash")
        .groupBy("root_parent_url", "category")
        .agg(count("*").alias("num_casts"))
    )
    channel_window = Window.partitionBy("channel")
    return resolve_channels(per_url, channels, "root_parent_url").select(
        *("channel", "category", "num_casts"),
        (col("num_casts") / F.sum("num_casts").over(channel_window)).alias("share"),
        row_number()
        .over(channel_window.orderBy(desc("num_casts"), "category"))
        .alias("rank"),
    )


def author_overlap(casts: DataFrame, channels: DataFrame, k: int = 5) -> DataFrame:
    """Return each channel's `k` closest channels by Jaccard similarity of their author sets."""
    author_channels = with_all_channels(
        casts.select("fid", "parent_url"), channels, "parent_url"
    )
    ranked = closest_channels(author_channels, k, jaccard).withColumnRenamed(
        "closeness", "jaccard"
    )
    return ranked.select("channel", "rank", "other_channel", "num_shared", "jaccard")


def find_threshold_crossings(
    actions: DataFrame,
    casts: DataFrame,
    channels: DataFrame,
    feature_rows: DataFrame,
    threshold: int = 100,
) -> DataFrame:
    """Find the first batch whose increment leaves each action's counter at or above the threshold.

    Actions that track the same channel and category receive the same increments, so running totals
    are computed per (channel, category) pair instead of per action, with at most one entry per
    batch tag.
    """
    keyed_actions = actions.withColumn(
        "watch", struct("count_channel", "count_category")
    )
    counter_keys = keyed_actions.select("watch").distinct()
    by_channel = channel_activity(
        casts, channels, floor_to_window("ts").alias("window")
    ).join(counter_keys, col("channel") == col("watch.count_channel"))
    by_category = category_activity(coerce_rows(feature_rows)).join(
        counter_keys, col("category") == col("watch.count_category")
    )
    increments = by_channel.select(
        "watch", format_hour_tag("window").alias("batch_tag"), "num_casts"
    ).union(by_category.select("watch", "batch_tag", "num_casts"))
    running_total = F.sum("num_casts").over(
        Window.partitionBy("watch").orderBy("batch_tag")
    )
    batch_totals = increments.select(
        "watch", struct("batch_tag", running_total.alias("gained")).alias("step")
    )
    timelines = batch_totals.groupBy("watch").agg(collect_set("step").alias("steps"))
    qualifying_steps = F.filter(
        "steps", lambda step: col("count_casts") + step["gained"] >= threshold
    )
    action_timelines = salted_join(keyed_actions, timelines, "watch", "left")
    return action_timelines.withColumn("at", array_min(qualifying_steps)).select(
        "id",
        col("at.batch_tag").alias("crossed_tag"),
        (col("count_casts") + col("at.gained")).alias("count_at_crossing"),
    )
