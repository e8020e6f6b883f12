"""Incremental processing: find pending runs and sync source changes since a job last ran."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, pmod, xxhash64

from feedlake.operators.merge import carry_changes
from feedlake.operators.runs import Run
from feedlake.sources.store import Store, Table

# Tables are compared by hashing their keys into this many buckets, with one checksum per bucket.
_NUM_HASH_BUCKETS = 4_096


def pending_runs(store: Store, step: str, runs: list[Run]) -> list[Run]:
    """Return the runs for which `step` has not been committed, deduplicated and in order."""
    runs_by_tag = {run.tag: run for run in runs}
    return [runs_by_tag[tag] for tag in store.pending(step, runs_by_tag)]


def source_snapshot_table(table: Table) -> Table:
    """Return the table in which `sync_source_changes` stores the previous source snapshot."""
    return Table(f"{table.name}_last_seen", table.schema)


def sync_source_changes(
    store: Store, table: Table, source: DataFrame, key: str
) -> None:
    """Apply the source's inserts, updates and deletes since the last sync to a stored table.

    Values unchanged in the source are left as stored. This preserves counters incremented by the
    jobs and updates that other writers made directly to the stored table. Only the hash buckets
    that contain source changes are shuffled.
    """
    with store.transaction() as txn:
        if not store.has(table):
            txn.replace(table, source)
            txn.copy(table, source_snapshot_table(table))
        elif _find_changed_buckets(
            before := store.read(source_snapshot_table(table)), source, key
        ):
            after = txn.replace(source_snapshot_table(table), source)
            target = store.read(table)
            # A live source may have changed since the comparison, so diff against its new snapshot.
            in_changed_bucket = _hash_bucket(key).isin(
                _find_changed_buckets(before, after, key)
            )
            merged = carry_changes(
                *(df.filter(in_changed_bucket) for df in (target, before, after)), key
            )
            txn.replace(table, target.filter(~in_changed_bucket).unionByName(merged))


def _hash_bucket(key: str) -> Column:
    return pmod(xxhash64(key), _NUM_HASH_BUCKETS)


def _find_changed_buckets(one: DataFrame, other: DataFrame, key: str) -> list[int]:
    """Return the buckets whose checksums (sums of 64-bit row hashes) differ between two tables."""
    signed_rows = one.withColumn("_sign", lit(1)).unionByName(
        other.withColumn("_sign", lit(-1))
    )
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    checksum = xxhash64(*one.columns, *map(isnull, one.columns)).cast("decimal(19, 0)")
    checksum_diffs = signed_rows.groupBy(_hash_bucket(key)).agg(
        F.sum(checksum * col("_sign")).alias("balance")
    )
    return [
        bucket_id for bucket_id, _ in checksum_diffs.filter("balance != 0").collect()
    ]
