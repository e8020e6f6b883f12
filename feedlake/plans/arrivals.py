"""Incremental, exactly-once processing of a growing table using arrival-time watermarks.

A row is *finalised* once both its `ts` and `received_at` are before the stored watermark. A
late-arriving row has an old `ts` but a new `received_at`, so it is still picked up. A redelivered
row keeps its original arrival time, so it is finalised once, together with its duplicates.

Spark cannot skip Parquet data based on TIMESTAMP_NTZ filters. A second watermark therefore tracks
the modification time of the oldest file that still has pending rows, and older files are skipped.
"""

from datetime import datetime, timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from feedlake.functions.clock import EPOCH, timestamp_literal
from feedlake.sources.store import Store, Transaction

# Rows and files may become visible in the warehouse out of arrival order by up to this much.
MAX_OUT_OF_ORDERNESS = timedelta(minutes=15)

_TIMESTAMP_RESOLUTION = timedelta(microseconds=1)


def get_watermark(store: Store | Transaction, name: str) -> datetime | None:
    """Return the named watermark, or None if it has not been set yet."""
    epoch_micros = store.mark(name)
    return (
        None if epoch_micros is None else EPOCH + epoch_micros * _TIMESTAMP_RESOLUTION
    )


def rows_after_watermark(
    store: Store | Transaction, name: str, df: DataFrame
) -> DataFrame:
    """Return the rows whose `ts` or `received_at` is at or after the named watermark."""
    if (watermark := get_watermark(store, name)) is None:
        return df
    file_watermark = store.mark(f"{name} files")
    modified_at = _file_modification_time(df)
    if file_watermark is not None and modified_at is not None:
        df = df.filter(
            modified_at
            >= timestamp_micros(
                lit(file_watermark - MAX_OUT_OF_ORDERNESS // _TIMESTAMP_RESOLUTION)
            )
        )
    return df.filter(~_is_before(watermark))


def advance_watermark(
    txn: Transaction, name: str, df: DataFrame, until: datetime = datetime.max
) -> DataFrame:
    """Advance the watermark as far as the data is complete, capped at `until`.

    Returns the newly finalised rows. The caller must commit their results in the same transaction.
    """
    pending = rows_after_watermark(txn, name, df)
    if (max_received_at := pending.agg(F.max("received_at")).first()[0]) is None:
        return pending.limit(0)
    txn.advance(
        name,
        (min(max_received_at - MAX_OUT_OF_ORDERNESS, until) - EPOCH)
        // _TIMESTAMP_RESOLUTION,
    )
    is_finalised = _is_before(get_watermark(txn, name))
    if (modified_at := _file_modification_time(df)) is not None:
        (file_watermark,) = (
            pending.filter(~is_finalised).agg(unix_micros(F.min(modified_at))).first()
        )
        txn.advance(f"{name} files", file_watermark)
    return pending.filter(is_finalised)


def _is_before(cutoff: datetime) -> Column:
    return (col("ts") < timestamp_literal(cutoff)) & (
        col("received_at") < timestamp_literal(cutoff)
    )


def _file_modification_time(df: DataFrame) -> Column | None:
    """Return each row's file modification time, or None if `df` is not read directly from files."""
    try:
        return df.metadataColumn("_metadata")["file_modification_time"]
    except AnalysisException:
        return None
