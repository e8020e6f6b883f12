"""Count each cast's reactions in its first 72 hours from the cast and reaction streams.

A stream-stream join would keep all reactions to a viral cast in one task's state for days. Instead,
each micro-batch appends its casts and per-cast deltas, partitioned by the cast's window. When a
window closes, they are aggregated into final rows and evicted from state. No batch rewrites a cast.
"""

import logging
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, when
from pyspark.sql.streaming import DataStreamWriter

from feedlake.functions.clock import (
    ENGAGEMENT_WAIT,
    EPOCH,
    WINDOW,
    timestamp_literal,
    format_window_tag,
)
from feedlake.operators.joins import bloom_prefilter, salted_join
from feedlake.operators.merge import get_new_rows
from feedlake.operators.runs import Run
from feedlake.sources.scratch import cached
from feedlake.sources.store import Store, Table, Transaction
from feedlake.sources.warehouse import replace_null_markers
from feedlake.streaming.sinks import transactional_sink

log = logging.getLogger(__name__)

# Rows received more than this long after their event time are dropped.
MAX_DELAY = timedelta(hours=24)
# How far a row's `received_at` may lag the latest value seen in its stream.
MAX_OUT_OF_ORDERNESS = timedelta(minutes=30)

_DELTA_SCHEMA = "hash string, num_likes bigint, num_recasts bigint"
_EVENT_SCHEMA = (
    "event_id string, kind string, hash string, fid bigint, ts timestamp_ntz"
)
OPEN_CASTS = Table(
    "open_casts",
    "hash string, fid bigint, ts timestamp_ntz, batch_tag string",
    by_tag=True,
)
OPEN_CAST_DELTAS = Table(
    "open_gains", f"{_DELTA_SCHEMA}, batch_tag string", by_tag=True
)
FINALIZED_CASTS = Table(
    "settled_casts", f"{_DELTA_SCHEMA}, fid bigint, ts timestamp_ntz"
)
PENDING_REACTIONS = Table(
    "waiting_reactions", "hash string, kind string, ts timestamp_ntz"
)
# Duplicates share the same `received_at`, so deduplication only needs recent events.
RECENT_EVENTS = Table(
    "recent_events", "event_id string, stream string, received_at timestamp_ntz"
)
# Events too far out of order to deduplicate. They are stored but not counted.
OUT_OF_ORDER_EVENTS = Table(
    "out_of_order", f"{_EVENT_SCHEMA}, stream string, received_at timestamp_ntz"
)

_STREAMS = ("casts", "reactions")
_COUNTER_COLUMNS = {"like": "num_likes", "recast": "num_recasts"}
_MICROSECOND = timedelta(microseconds=1)


def count_engagement(
    casts: DataFrame,
    reactions: DataFrame,
    store: Store,
    max_disorder: timedelta = MAX_OUT_OF_ORDERNESS,
) -> DataStreamWriter:
    """Count likes and recasts per cast.

    Each stream must be ordered by `received_at` to within `max_disorder`; either may lag the other.
    """
    cast_events = casts.selectExpr(
        *("'cast ' || hash AS event_id", "'casts' AS stream", "'cast' AS kind"),
        *("hash", "fid", "ts", "received_at"),
    )
    reaction_events = replace_null_markers(reactions, "reactions").selectExpr(
        "string(reaction_id)",
        "'reactions'",
        "kind",
        "target_hash",
        "fid",
        "ts",
        "received_at",
    )
    is_on_time = col("received_at") <= col("ts") + lit(MAX_DELAY)
    events = cast_events.union(reaction_events).filter(
        col("hash").isNotNull() & is_on_time
    )
    process_batch = partial(_process_batch, max_disorder=max_disorder)
    return transactional_sink(events, store, "count_engagement", process_batch)


def engagement_counts(store: Store) -> DataFrame:
    """Return the current like and recast counts for both open and finalized casts."""
    open_counts = _sum_engagement_deltas(
        store.read(OPEN_CASTS), store.read(OPEN_CAST_DELTAS)
    )
    return open_counts.unionByName(store.read(FINALIZED_CASTS)).drop("ts")


def _process_batch(
    batch: DataFrame, store: Store, changes: Transaction, max_disorder: timedelta
) -> None:
    max_received_at = dict(batch.groupBy("stream").agg(F.max("received_at")).collect())
    prev_watermarks = {
        stream: _watermark_time(store.mark(f"{stream}_horizon")) for stream in _STREAMS
    }
    new_watermarks = dict(prev_watermarks)
    for stream, received_at in max_received_at.items():
        watermark_micros = (received_at - max_disorder - EPOCH) // _MICROSECOND
        new_watermarks[stream] = _watermark_time(
            changes.advance(f"{stream}_horizon", watermark_micros)
        )

    if not (
        out_of_order_events := batch.filter(~_is_at_or_after_watermark(prev_watermarks))
    ).isEmpty():
        count = changes.append(OUT_OF_ORDER_EVENTS, out_of_order_events).count()
        log.warning(
            "%d rows came too far out of order; see %s", count, OUT_OF_ORDER_EVENTS.name
        )
    recent_events = store.read(RECENT_EVENTS)
    in_order_events = batch.filter(_is_at_or_after_watermark(prev_watermarks))
    with cached(
        get_new_rows(
            recent_events, in_order_events.dropDuplicates(["event_id"]), "event_id"
        )
    ) as new_events:
        changes.replace(
            RECENT_EVENTS,
            recent_events.union(new_events[recent_events.columns]).filter(
                _is_at_or_after_watermark(new_watermarks)
            ),
        )
        _match_reactions_to_casts(
            new_events, changes, casts_from=new_watermarks["casts"] - MAX_DELAY
        )
    _finalize_windows(changes, reactions_from=new_watermarks["reactions"] - MAX_DELAY)


def _match_reactions_to_casts(
    events: DataFrame, changes: Transaction, casts_from: datetime
) -> None:
    """Append new casts, aggregate matched reactions into deltas and buffer unmatched ones."""
    is_cast = col("stream") == "casts"
    ts = col("ts")
    posted_at = col("posted_at")
    changes.append(
        OPEN_CASTS,
        events.filter(is_cast).withColumn("batch_tag", format_window_tag("ts")),
    )
    reactions = events.filter(~is_cast)["hash", "kind", "ts"].union(
        changes.read(PENDING_REACTIONS)
    )
    open_casts = changes.read(OPEN_CASTS).select(
        "hash", ts.alias("posted_at"), "batch_tag"
    )
    open_casts = bloom_prefilter(open_casts, reactions, "hash")
    may_still_match = ts >= timestamp_literal(casts_from)
    with cached(salted_join(reactions, open_casts, "hash", "left")) as joined_df:
        changes.replace(
            PENDING_REACTIONS, joined_df.filter(posted_at.isNull() & may_still_match)
        )
        eligible_reactions = joined_df.filter(
            (ts >= posted_at) & (ts < posted_at + lit(ENGAGEMENT_WAIT))
        )
        count_exprs = (
            count_if(col("kind") == kind).alias(name)
            for kind, name in _COUNTER_COLUMNS.items()
        )
        changes.append(
            OPEN_CAST_DELTAS,
            eligible_reactions.groupBy("hash", "batch_tag").agg(*count_exprs),
        )


def _finalize_windows(changes: Transaction, reactions_from: datetime) -> None:
    """Finalize the windows whose counts can no longer be changed by future reactions."""
    close_times = {
        tag: Run(tag).hour + WINDOW + ENGAGEMENT_WAIT
        for tag in changes.tags(OPEN_CASTS)
    }
    if closed_tags := [
        tag for tag, close_time in close_times.items() if close_time <= reactions_from
    ]:
        casts, deltas = (
            changes.read(table, closed_tags) for table in (OPEN_CASTS, OPEN_CAST_DELTAS)
        )
        changes.append(FINALIZED_CASTS, _sum_engagement_deltas(casts, deltas))
        changes.drop_tags(OPEN_CASTS, closed_tags)
        changes.drop_tags(OPEN_CAST_DELTAS, closed_tags)


def _sum_engagement_deltas(casts: DataFrame, deltas: DataFrame) -> DataFrame:
    totals = deltas.groupBy("hash").agg(
        *(F.sum(name).alias(name) for name in _COUNTER_COLUMNS.values())
    )
    return (
        casts.drop("batch_tag")
        .join(totals, "hash", "left")
        .fillna(0, list(_COUNTER_COLUMNS.values()))
    )


def _watermark_time(watermark_micros: int | None) -> datetime:
    """Convert a stored watermark to the earliest `received_at` still considered in order."""
    return (
        datetime.min + MAX_DELAY
        if watermark_micros is None
        else EPOCH + watermark_micros * _MICROSECOND
    )


def _is_at_or_after_watermark(watermarks: dict[str, datetime]) -> Column:
    """Return whether an event was received at or after its stream's watermark."""
    watermark_exprs = (
        when(col("stream") == stream, timestamp_literal(watermark))
        for stream, watermark in watermarks.items()
    )
    return col("received_at") >= coalesce(*watermark_exprs)
