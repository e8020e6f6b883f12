"""Hash bucketing for stored tables, so that looking up a few keys reads only a few files.

A folder tagged `5of64` holds keys whose hash modulo 64 is 5; a folder without a bucket tag may hold
any key. Because each folder is self-describing, the bucket count can double as the table grows,
splitting one full bucket at a time, and a run never rewrites buckets it has not modified.
"""

import math
import re
from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import format_string, isnull, pmod, when, xxhash64

from feedlake.sources.store import WriteLayout, Store, Table, Transaction, tag_of_folder

BUCKET_BYTES = 64 * 1024 * 1024

_MAX_FOLDERS_PER_BUCKET = 8


@dataclass(frozen=True)
class BucketedTable:
    """A `table` hash-bucketed by `key`. Buckets are split when they exceed `bucket_bytes`."""

    table: Table
    key: str
    bucket_bytes: int = BUCKET_BYTES

    def holding(self, store: Store, keys: DataFrame) -> DataFrame:
        """Read all rows from the buckets that `keys` hash to."""
        return store.read_folders(self.table, self._folders_for(store, keys))

    def take(self, txn: Transaction, keys: DataFrame) -> DataFrame:
        """Drop the buckets for `keys` and return their rows for the caller to edit and append."""
        txn.drop_folders(self.table, folders := self._folders_for(txn, keys))
        return txn.read_folders(self.table, folders)

    def remove(self, txn: Transaction, keys: DataFrame) -> None:
        """Delete the rows matching `keys`, rewriting only the affected buckets."""
        if folders := self._folders_for(txn, keys):
            remaining_df = txn.read_folders(self.table, folders).join(
                keys, self.key, "left_anti"
            )
            txn.drop_folders(self.table, folders)
            self.append(txn, remaining_df)

    def append(self, txn: Transaction, df: DataFrame) -> None:
        """Append rows to their buckets, then compact or split those buckets as needed."""
        existing_folders = set(txn.folders(self.table))
        txn.append(self.table, df, self._layout(self._count(txn)))
        self._tidy(
            txn,
            set(
                map(
                    _parse_bucket_folder,
                    set(txn.folders(self.table)) - existing_folders,
                )
            ),
        )

    def sort_in(self, txn: Transaction) -> None:
        """Redistribute unbucketed data into buckets if it exceeds the size of one bucket."""
        self._tidy(txn, {_parse_bucket_folder("")})

    def _folders_for(self, store: Store | Transaction, keys: DataFrame) -> list[str]:
        bucket_by_folder = {
            folder: _parse_bucket_folder(folder) for folder in store.folders(self.table)
        }
        bucket_counts = {count for _, count in bucket_by_folder.values()}
        max_buckets, bucket_ids = max(bucket_counts, default=1), {0}
        if max_buckets > 1:
            # Collects at most one ID per bucket, regardless of the number of keys.
            ids_df = (
                keys.dropna(subset=self.key)
                .select(self._bucket(max_buckets))
                .distinct()
            )
            bucket_ids = {bucket_id for (bucket_id,) in ids_df.collect()}
        target_buckets = {
            (bucket_id % count, count)
            for bucket_id in bucket_ids
            for count in bucket_counts
        }
        return [
            folder
            for folder, bucket in bucket_by_folder.items()
            if bucket in target_buckets
        ]

    def _tidy(self, txn: Transaction, buckets: set[tuple[int, int]]) -> None:
        folders_by_bucket = defaultdict(list)
        to_rewrite = []
        num_buckets = self._count(txn)
        for folder in txn.folders(self.table):
            folders_by_bucket[_parse_bucket_folder(folder)].append(folder)
        for bucket in buckets & folders_by_bucket.keys():
            fill_ratio = (
                txn.usage(self.table, folders_by_bucket[bucket]).num_bytes
                / self.bucket_bytes
            )
            if fill_ratio > 1:
                num_buckets = max(
                    num_buckets, bucket[1] * 2 ** math.ceil(math.log2(fill_ratio))
                )
            if (
                fill_ratio > 1
                or len(folders_by_bucket[bucket]) > _MAX_FOLDERS_PER_BUCKET
            ):
                to_rewrite += folders_by_bucket[bucket]
        if to_rewrite:
            txn.append(
                self.table,
                txn.read_folders(self.table, to_rewrite),
                self._layout(num_buckets),
            )
            txn.drop_folders(self.table, to_rewrite)

    def _count(self, txn: Transaction) -> int:
        return max(
            (_parse_bucket_folder(folder)[1] for folder in txn.folders(self.table)),
            default=1,
        )

    def _bucket(self, num_buckets: int) -> Column:
        # Spread null keys across buckets: they are never looked up, and would otherwise cause skew
        # that splitting cannot fix.
        hash_col = when(isnull(self.key), xxhash64("*")).otherwise(xxhash64(self.key))
        return pmod(hash_col, num_buckets)

    def _layout(self, num_buckets: int) -> WriteLayout:
        return WriteLayout(
            format_string(f"%dof{num_buckets}", self._bucket(num_buckets))
            if num_buckets > 1
            else None
        )


def _parse_bucket_folder(folder: str) -> tuple[int, int]:
    """Return a folder's (bucket ID, bucket count), or (0, 1) if it is unbucketed."""
    match = re.fullmatch(r"(\d+)of(\d+)", tag_of_folder(folder))
    return (int(match[1]), int(match[2])) if match else (0, 1)
