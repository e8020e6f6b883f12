"""Count casts per channel and category, record the counts and increment the action counters.

Each step atomically commits its history rows, updated counters and completed runs, so a run is
applied exactly once across restarts. If the store has no scheduled actions, only the history
tables are updated.
"""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, lit, when

from feedlake.functions.clock import is_late, format_hour_tag, floor_to_window
from feedlake.operators.channels import channel_activity
from feedlake.operators.feature_files import category_activity
from feedlake.operators.merge import increment, upsert
from feedlake.operators.runs import (
    Run,
    assign_runs,
    create_runs_df,
    collect_tags,
    get_run_tags,
    filter_by_tags,
)
from feedlake.plans.progress import pending_runs
from feedlake.plans.tables import (
    CATEGORY_COUNTS,
    CHANNEL_ARRIVALS,
    CHANNEL_COUNTS,
    SCHEDULED_ACTIONS,
)
from feedlake.sources.scratch import cached
from feedlake.sources.store import Store

log = logging.getLogger(__name__)

_HISTORY_TABLES = {"channel": CHANNEL_COUNTS, "category": CATEGORY_COUNTS}


def apply_channel_counts(
    store: Store, casts: DataFrame, channels: DataFrame, runs: list[Run]
) -> None:
    """Count top-level casts per two-hour run and channel, including channels no action tracks."""

    def count_by_channel(pending: list[Run]) -> DataFrame:
        return channel_activity(assign_runs(casts, pending), channels, "batch_tag")

    apply_counts(store, runs, channel=count_by_channel)


def apply_category_counts(store: Store, features: DataFrame, runs: list[Run]) -> None:
    """Count typed feature rows per run tag and category, including the null category."""

    def count_by_category(pending: list[Run]) -> DataFrame:
        return category_activity(filter_by_tags(features, get_run_tags(pending)))

    apply_counts(store, runs, category=count_by_category)


def apply_counts(
    store: Store, runs: list[Run], **count_fns: Callable[[list[Run]], DataFrame]
) -> None:
    """Record counts by `channel`, `category` or both, and increment the counters in one commit.

    Each function takes the pending runs and returns `batch_tag`, its key column and `num_casts`.
    """
    original_actions = actions = store.read(SCHEDULED_ACTIONS)
    with store.transaction() as txn:
        for key, count_fn in count_fns.items():
            history_table = _HISTORY_TABLES[key]
            if pending := pending_runs(store, history_table.name, runs):
                run_times = create_runs_df(store.spark, pending).withColumnRenamed(
                    "started_at", "counted_at"
                )
                counts = txn.append(
                    history_table,
                    count_fn(pending).join(broadcast(run_times), "batch_tag"),
                )
                if store.has(SCHEDULED_ACTIONS):
                    actions = increment_counters(actions, counts, key)
                txn.finish(history_table.name, get_run_tags(pending))
                log.info("applying %s of %d runs", history_table.name, len(pending))
        if actions is not original_actions:
            txn.replace(SCHEDULED_ACTIONS, actions)


def increment_counters(actions: DataFrame, counts: DataFrame, key: str) -> DataFrame:
    """Add `num_casts` to the counters of actions that match on `key` ('channel' or 'category')."""
    join_key = f"count_{key}"
    increments = counts.withColumnRenamed(key, join_key)
    return increment(
        actions, increments, join_key, counter="count_casts", by="num_casts"
    )


def record_on_time_counts(store: Store, casts: DataFrame, channels: DataFrame) -> None:
    """Seed the arrival history with on-time cast counts per window and channel."""
    store.seed(
        CHANNEL_ARRIVALS,
        _count_arrivals(casts.filter(~is_late()), channels, "num_on_time"),
    )


def merge_late_counts(store: Store, casts: DataFrame, channels: DataFrame) -> None:
    """Upsert late counts into the arrival history; `casts` must hold all of a window's late casts.

    The late count is stored separately from the on-time count and overwritten rather than
    incremented, so the merge is idempotent. Windows without late casts are not read or written.
    """
    counts = _count_arrivals(casts.filter(is_late()), channels, "num_late")
    with cached(counts) as late_counts, store.transaction() as txn:
        existing_counts = store.read(
            CHANNEL_ARRIVALS, tags := collect_tags(late_counts)
        )
        merged_counts = upsert(
            existing_counts, late_counts, ["batch_tag", "channel"], ["num_late"]
        )
        txn.drop_tags(CHANNEL_ARRIVALS, tags)
        txn.append(CHANNEL_ARRIVALS, merged_counts)


def get_corrected_history(store: Store) -> DataFrame:
    """Return the on-time count, total count and `change` type per window and channel."""
    num_on_time = col("num_on_time")
    num_late = col("num_late")
    change_type = (
        when(num_on_time.isNull(), "inserted")
        .when(num_late.isNull(), "kept")
        .otherwise("updated")
    )
    return store.read(CHANNEL_ARRIVALS).select(
        "batch_tag",
        "channel",
        num_on_time.alias("num_before"),
        (coalesce(num_on_time, lit(0)) + coalesce(num_late, lit(0))).alias("num_casts"),
        change_type.alias("change"),
    )


def _count_arrivals(
    casts: DataFrame, channels: DataFrame, count_column: str
) -> DataFrame:
    counts = channel_activity(casts, channels, floor_to_window("ts").alias("window"))
    null_count = lit(None).cast("bigint")
    count_exprs = {
        "num_on_time": null_count,
        "num_late": null_count,
        count_column: col("num_casts"),
    }
    return counts.withColumns({"batch_tag": format_hour_tag("window"), **count_exprs})
