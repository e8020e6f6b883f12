"""Streaming deduplication with watermark-bounded state."""

from collections.abc import Iterator
from datetime import timedelta

import pyarrow as pa
from pyspark.sql import DataFrame

from feedlake.functions.clock import to_zoned

# Rows exactly at the watermark are dropped, so add a small margin to the requested delay.
_WATERMARK_MARGIN = timedelta(seconds=1)


def deduplicate_events(
    events: DataFrame, id_col: str, time_col: str, watermark_delay: timedelta
) -> DataFrame:
    """Deduplicate events, adding a watermarked `event_time` column derived from `time_col`.

    Events must not lag the stream's latest event time by more than `watermark_delay`.
    """
    # Stateful deduplication shuffles every duplicate, so deduplicate within Arrow batches first.
    locally_deduped_df = events.mapInArrow(_distinct_within_batches, events.schema)
    timestamped_df = locally_deduped_df.withColumn("event_time", to_zoned(time_col))
    watermarked_df = timestamped_df.withWatermark(
        "event_time", to_interval_string(watermark_delay + _WATERMARK_MARGIN)
    )
    return watermarked_df.dropDuplicates([id_col, "event_time"])


def to_interval_string(duration: timedelta) -> str:
    """Format a duration as a Spark interval string for watermarks and windows."""
    return f"{duration // timedelta(seconds=1)} seconds"


def _distinct_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        groups = pa.table(batch).group_by(batch.column_names, use_threads=False)
        yield from groups.aggregate([]).to_batches()
