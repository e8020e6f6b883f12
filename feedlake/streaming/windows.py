"""Windowed streaming counts over inputs that arrive in `received_at` order.

Lateness is determined from each row's event and arrival timestamps, so results do not depend on
micro-batch boundaries. The watermark is only used to evict state for closed windows.

Counts never decrease, so they are stored as append-only update logs in which the maximum count per
key is the current value. This makes batch writes idempotent.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    least,
    lit,
    to_date,
    unix_seconds,
    window,
)
from pyspark.sql.streaming import DataStreamWriter

from feedlake.functions.clock import (
    ALLOWED_LATENESS,
    HOUR,
    WINDOW,
    floor_minutes,
    timestamp_literal,
    is_late,
    floor_to_window,
)
from feedlake.operators.ranking import top_k
from feedlake.sources.filesystem import FileSystem
from feedlake.sources.scratch import cached
from feedlake.sources.warehouse import replace_null_markers
from feedlake.streaming.redeliveries import deduplicate_events, to_interval_string
from feedlake.streaming.sinks import idempotent_sink

HOT_WINDOW = HOUR
HOT_SLIDE = timedelta(minutes=15)
HOT_CASTS_TOP_K = 10


def count_channel_windows(casts: DataFrame, root: str) -> DataStreamWriter:
    """Count casts per channel URL and two-hour window, until 45 minutes after the window ends."""
    on_time = replace_null_markers(casts, "casts").filter(
        col("parent_url").isNotNull() & ~is_late()
    )
    events = on_time.withColumns(
        {"start": floor_to_window("ts"), "key": col("parent_url")}
    )
    counts = _running_counts(events, "hash", WINDOW, patience=WINDOW + ALLOWED_LATENESS)
    return idempotent_sink(
        counts,
        root,
        "channel_windows",
        lambda batch: _append(batch, f"{root}/channel_windows"),
    )


def channel_window_counts(spark: SparkSession, root: str) -> DataFrame:
    """Read the current counts written by `count_channel_windows`, including open windows."""
    return _get_current_counts(
        _read_count_log(spark, f"{root}/channel_windows")
    ).select(
        col("start").alias("window_start"),
        (col("start") + lit(WINDOW)).alias("window_end"),
        col("key").alias("channel_url"),
        col("count").alias("num_casts"),
    )


def write_hot_casts(reactions: DataFrame, root: str) -> DataStreamWriter:
    """Write the top casts by reaction count for one-hour windows sliding every 15 minutes.

    Each reaction is counted once in a 15-minute bucket rather than in four overlapping windows.
    After each micro-batch, rankings for the affected windows are recomputed from the buckets.
    """
    is_on_time = col("received_at") <= col("ts") + lit(ALLOWED_LATENESS)
    on_time = replace_null_markers(reactions, "reactions").filter(
        col("target_hash").isNotNull() & is_on_time
    )
    events = on_time.withColumns(
        {"start": floor_minutes("ts", HOT_SLIDE), "key": col("target_hash")}
    )

    def write_batch(batch: DataFrame) -> None:
        with cached(batch):
            _append(batch, f"{root}/reaction_quarters")
            min_start, max_start = batch.agg(F.min("start"), F.max("start")).first()
        if min_start is not None:
            _append(
                _compute_hot_casts(reactions.sparkSession, root, min_start, max_start),
                f"{root}/hot_lists",
            )

    counts = _running_counts(
        events, "reaction_id", HOT_SLIDE, patience=ALLOWED_LATENESS
    )
    return idempotent_sink(counts, root, "hot_casts", write_batch)


def read_hot_casts(spark: SparkSession, root: str) -> DataFrame:
    """Read the latest ranking written by `write_hot_casts` per window, including open windows."""
    return _top_k_per_window(
        _get_current_counts(_read_count_log(spark, f"{root}/hot_lists"))
    ).select(
        col("start").alias("window_start"),
        "rank",
        col("key").alias("target_hash"),
        col("count").alias("num_reactions"),
    )


def _running_counts(
    events: DataFrame, id_column: str, window_duration: timedelta, patience: timedelta
) -> DataFrame:
    """Return running counts of deduplicated events per `start` and `key`.

    Input events must not be delayed by more than `patience`. Event time is capped at arrival time
    so that future-dated rows cannot advance the watermark and close windows early. This can split
    a window's count across multiple `part` values, which readers sum.
    """
    projected = events.select(
        id_column, "start", "key", least("ts", "received_at").alias("time")
    )
    deduplicated = deduplicate_events(projected, id_column, "time", patience)
    counts = deduplicated.groupBy(
        window("event_time", to_interval_string(window_duration)), "start", "key"
    ).count()
    return counts.select(
        "start", "key", unix_seconds("window.start").alias("part"), "count"
    )


def _compute_hot_casts(
    spark: SparkSession, root: str, min_start: datetime, max_start: datetime
) -> DataFrame:
    """Compute the top casts for every window containing a bucket in [`min_start`, `max_start`]."""
    overlap = HOT_WINDOW - HOT_SLIDE
    earliest = min_start - overlap
    latest = max_start + overlap
    count_log = _read_count_log(spark, f"{root}/reaction_quarters").filter(
        col("day").between(earliest.date(), latest.date())
        & col("start").between(timestamp_literal(earliest), timestamp_literal(latest))
    )
    window_starts = (
        col("start") - lit(n * HOT_SLIDE) for n in range(HOT_WINDOW // HOT_SLIDE)
    )
    windowed_counts = _get_latest_partial_counts(count_log).withColumn(
        "start", explode(array(*window_starts))
    )
    affected_counts = windowed_counts.filter(
        col("start").between(timestamp_literal(earliest), timestamp_literal(max_start))
    )
    return _top_k_per_window(_sum_partial_counts(affected_counts)).drop("rank")


def _top_k_per_window(counts: DataFrame) -> DataFrame:
    return top_k(counts, ["start"], [desc("count"), "key"], HOT_CASTS_TOP_K)


def _get_current_counts(count_log: DataFrame) -> DataFrame:
    return _sum_partial_counts(_get_latest_partial_counts(count_log))


def _get_latest_partial_counts(count_log: DataFrame) -> DataFrame:
    return count_log.groupBy("start", "key", "part").agg(F.max("count").alias("count"))


def _sum_partial_counts(partial_counts: DataFrame) -> DataFrame:
    return partial_counts.groupBy("start", "key").agg(F.sum("count").alias("count"))


def _append(updates: DataFrame, path: str) -> None:
    updates.withColumn("day", to_date("start")).write.parquet(
        path, "append", partitionBy="day"
    )


def _read_count_log(spark: SparkSession, path: str) -> DataFrame:
    schema = "start timestamp_ntz, key string, part bigint, count bigint, day date"
    paths = [path] if FileSystem(spark, path).exists(path) else []
    return spark.read.schema(schema).parquet(*paths)
