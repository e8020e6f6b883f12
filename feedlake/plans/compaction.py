"""Store casts partitioned by day and compact the small files created by hourly loads.

Late-arriving casts make every load write to several partitions, so each day accumulates dozens of
small files. Compaction rewrites a day and swaps its folders in one atomic commit: readers see either
the old files or the new ones, and an interrupted job leaves the table unchanged.
"""

import json
import logging
import math
from collections.abc import Iterable, Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, from_json, lit, pmod, to_date, xxhash64

from feedlake.functions.clock import format_hour_tag
from feedlake.operators.runs import collect_tags, filter_by_tags
from feedlake.plans.tables import DAILY_CASTS
from feedlake.sources.filesystem import StorageUsage
from feedlake.sources.store import WriteLayout, Store, Transaction, tag_of_folder

log = logging.getLogger(__name__)

TARGET_BYTES = 128 * 1024 * 1024

_LOADED = "loaded casts"
_COMPACTED = "compacted casts"
_MAX_ATTEMPTS = 5


def append_hourly_loads(
    store: Store, casts: DataFrame, hour_tags: Iterable[str] | None = None
) -> None:
    """Append the raw rows received during `hour_tags`, defaulting to all hours.

    Each hour is loaded only once, so it must have ended. It is written to separate files in every
    daily partition it touches.
    """
    tagged_casts = casts.withColumn("batch_tag", format_hour_tag("received_at"))
    if hour_tags := store.pending(
        _LOADED, collect_tags(tagged_casts) if hour_tags is None else hour_tags
    ):
        with store.transaction() as txn:
            txn.append(
                DAILY_CASTS,
                filter_by_tags(tagged_casts, hour_tags),
                WriteLayout(_day(), col("batch_tag")),
            )
            txn.finish(_LOADED, hour_tags)


def compact_days(
    store: Store, before: date, target_bytes: int = TARGET_BYTES
) -> list[str]:
    """Compact the daily partitions before a date into time-sorted files of about `target_bytes`.

    Rows are preserved exactly. Days with no new data since their last compaction are skipped.
    Replaced files are then purged. Returns the paths that `Store.purge` could not remove.
    """
    eligible_days = [day for day in store.tags(DAILY_CASTS) if day < before.isoformat()]
    uncompacted_folders = store.pending(
        _COMPACTED, store.folders(DAILY_CASTS, eligible_days)
    )
    if days := set(map(tag_of_folder, uncompacted_folders)):
        with store.transaction() as txn:
            _rewrite_to_size(txn, days, target_bytes)
            txn.finish(_COMPACTED, txn.folders(DAILY_CASTS, days))
        log.info("compacted %d days, %s to %s", len(days), min(days), max(days))
    return store.purge(DAILY_CASTS.name)


def usage_by_day(
    store: Store | Transaction, days: Iterable[str] | None = None
) -> dict[str, StorageUsage]:
    """Return the data file count and size in bytes for each of `days`, defaulting to all days."""
    folders_by_day = {}
    for folder in store.folders(DAILY_CASTS, days):
        folders_by_day.setdefault(tag_of_folder(folder), []).append(folder)
    return {
        day: store.usage(DAILY_CASTS, folders)
        for day, folders in folders_by_day.items()
    }


def _rewrite_to_size(txn: Transaction, days: set[str], target_bytes: int) -> None:
    """Rewrite `days` into files of about `target_bytes`, retrying any that miss the target.

    Small files compress poorly, so the initial estimate can overstate a day's size.
    """
    pending_usage = usage_by_day(txn, days)
    for _ in range(_MAX_ATTEMPTS):
        num_files_by_day = {
            day: math.ceil(usage.num_bytes / target_bytes)
            for day, usage in pending_usage.items()
        }
        _rewrite_days(txn, num_files_by_day)
        pending_usage = {
            day: usage
            for day, usage in usage_by_day(txn, pending_usage).items()
            if not (usage.num_files - 1) / 2
            <= usage.num_bytes / target_bytes
            <= 2 * usage.num_files
        }
        if not pending_usage:
            return
    raise ValueError(
        f"the casts of {min(pending_usage)} do not fit files of {target_bytes:,} bytes"
    )


def _rewrite_days(txn: Transaction, num_files_by_day: Mapping[str, int]) -> None:
    """Hash-partition each day evenly into its given number of files, regardless of hourly skew."""
    file_counts = from_json(lit(json.dumps(num_files_by_day)), "map<string, int>")
    bucket = pmod(xxhash64("hash"), file_counts[_day()])
    casts = txn.read(DAILY_CASTS, num_files_by_day)
    txn.drop_tags(DAILY_CASTS, num_files_by_day)
    txn.append(
        DAILY_CASTS,
        casts,
        WriteLayout(_day(), bucket, one_file_each=True, order=("ts",)),
    )


def _day() -> Column:
    return to_date("ts").cast("string")
