"""Index of likes, recasts and replies, sorted by target cast for point lookups.

An event's timestamp can precede its cast's, so engagement lookups cannot be pruned by time. Instead,
files are sorted by target hash and use small row groups, each with a Bloom filter on that column.
Parquet can then skip row groups that contain none of the requested casts.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from feedlake.operators.engagement import all_events
from feedlake.plans.arrivals import advance_watermark, rows_after_watermark
from feedlake.plans.tables import ENGAGEMENT_EVENTS
from feedlake.sources.store import WriteLayout, Store
from feedlake.sources.tiers import take_rows_to_compact

ROW_GROUP_BYTES = 8 * 1024 * 1024

_WATERMARK_NAMES = ("indexed casts", "indexed reactions")
# Above this many casts, so many row groups match that a full scan is just as fast.
_MAX_PUSHDOWN_TARGETS = 2_000


def event_layout(row_group_bytes: int = ROW_GROUP_BYTES) -> WriteLayout:
    """Return the sort order and Parquet write options for the index files."""
    options = {
        "parquet.block.size": str(row_group_bytes),
        "parquet.bloom.filter.enabled#hash": "true",
        "parquet.bloom.filter.adaptive.enabled": "true",
    }
    return WriteLayout(order=("hash",), options=options)


def index_events(
    store: Store,
    casts: DataFrame,
    reactions: DataFrame,
    row_group_bytes: int = ROW_GROUP_BYTES,
) -> None:
    """Incrementally index newly arrived events, or all events on the first call."""
    with store.transaction() as txn:
        new_rows = (
            advance_watermark(txn, *source)
            for source in zip(_WATERMARK_NAMES, (casts, reactions))
        )
        events = all_events(*new_rows).unionByName(
            take_rows_to_compact(txn, ENGAGEMENT_EVENTS)
        )
        # Including `event_id` limits skew by spreading a hot cast's events over many files.
        clustered_events = events.repartitionByRange("hash", "event_id")
        txn.append(ENGAGEMENT_EVENTS, clustered_events, event_layout(row_group_bytes))


def lookup_events(
    store: Store, casts: DataFrame, reactions: DataFrame, targets: DataFrame
) -> DataFrame:
    """Return a superset of the events whose target `hash` is in `targets`.

    Events are read from the index up to the watermark and from the source tables after it, so the
    result is complete even if the index is stale or missing.
    """
    unindexed = all_events(
        *(
            rows_after_watermark(store, *source)
            for source in zip(_WATERMARK_NAMES, (casts, reactions))
        )
    )
    if not store.has(ENGAGEMENT_EVENTS):
        return unindexed
    indexed = store.read(ENGAGEMENT_EVENTS)
    hashes = [
        cast_hash
        for (cast_hash,) in targets.select("hash")
        .distinct()
        .take(_MAX_PUSHDOWN_TARGETS + 1)
    ]
    if len(hashes) <= _MAX_PUSHDOWN_TARGETS:
        indexed = indexed.filter(col("hash").isin(hashes))
    return indexed.unionByName(unindexed)
