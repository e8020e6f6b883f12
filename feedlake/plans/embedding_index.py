"""File-skipping index for cast embeddings, so a run reads only the files it needs.

Embeddings have no timestamp, and their hashes do not determine their file. Each file is therefore
scanned once for its hashes and indexed by the hours in which those casts were posted. If a cast is
unavailable at indexing time, the file is indexed by that cast's hash instead. Lookups use both
keys, so they find an embedding no matter how long before or after its cast it arrived.

A watermark tracks file modification time. Files at or after it are unindexed and always read.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, unix_micros, xxhash64

from feedlake.functions.clock import hours_since_epoch
from feedlake.operators.joins import bloom_prefilter
from feedlake.operators.runs import Run
from feedlake.plans.arrivals import MAX_OUT_OF_ORDERNESS
from feedlake.plans.tables import EMBEDDING_FILES
from feedlake.sources.store import Store
from feedlake.sources.tiers import take_rows_to_compact
from feedlake.sources.warehouse import Warehouse

# Most new embeddings belong to casts from the run's day or an adjacent day.
_NEARBY_DAY_OFFSETS = (-1, 0, 1)
# Above this many files, the IN filter costs more in query planning than it saves in the scan.
_MAX_NAMED_FILES = 10_000


def index_embeddings(store: Store, warehouse: Warehouse, runs: list[Run]) -> None:
    """Index new embedding files against the casts near `runs`, or all casts on the first call."""
    watermark = store.mark(EMBEDDING_FILES.name)
    unindexed = _read_with_file_metadata(warehouse)
    if watermark is None:
        casts = warehouse.table("casts")
    else:
        unindexed = unindexed.filter(col("written") >= watermark)
        days = (
            run.hour + timedelta(days=offset)
            for run in runs
            for offset in _NEARBY_DAY_OFFSETS
        )
        casts = warehouse.days_of("casts", days)
    if (max_mtime := unindexed.agg(F.max("written")).first()[0]) is None:
        return
    with store.transaction() as txn:
        new_watermark = max_mtime - MAX_OUT_OF_ORDERNESS // timedelta(microseconds=1)
        to_index = unindexed.filter(
            col("written") < txn.advance(EMBEDDING_FILES.name, new_watermark)
        )
        if not to_index.select("file").isEmpty():
            entries = _build_index_entries(to_index, casts).unionByName(
                take_rows_to_compact(txn, EMBEDDING_FILES)
            )
            txn.append(EMBEDDING_FILES, entries)


def lookup_embeddings(
    store: Store, warehouse: Warehouse, casts: DataFrame
) -> DataFrame:
    """Return a superset of the available embeddings for `casts`.

    The result is complete even if the index is stale or missing.
    """
    embeddings = _read_with_file_metadata(warehouse)
    if (watermark := store.mark(EMBEDDING_FILES.name)) is not None:
        keys = casts.select(explode(array(*_index_keys())).alias("key"))
        entries = bloom_prefilter(store.read(EMBEDDING_FILES), keys, "key").join(
            keys.distinct(), "key"
        )
        file_ids = [
            file_id
            for (file_id,) in entries.select("file")
            .distinct()
            .take(_MAX_NAMED_FILES + 1)
        ]
        if len(file_ids) <= _MAX_NAMED_FILES:
            embeddings = embeddings.filter(
                col("file").isin(file_ids) | (col("written") >= watermark)
            )
    return embeddings.drop("file", "written")


def _read_with_file_metadata(warehouse: Warehouse) -> DataFrame:
    """Read embeddings with a file ID (`file`) and modification time (`written`) for file pruning.

    The ID is a hash of modification time and size, so it is stable when a file is moved and changes
    when it is replaced.
    """
    embeddings = warehouse.table("cast_embeddings")
    metadata = embeddings.metadataColumn("_metadata")
    mtime = unix_micros(metadata["file_modification_time"])
    file_id = xxhash64(mtime, metadata["file_size"])
    return embeddings.withColumns({"file": file_id, "written": mtime})


def _build_index_entries(embeddings: DataFrame, casts: DataFrame) -> DataFrame:
    """Return the distinct (`file`, `key`) index entries for `embeddings`."""
    hashes = embeddings.select("file", "hash")
    cast_times = bloom_prefilter(casts.select("hash", "ts"), hashes, "hash").distinct()
    hashes_with_ts = hashes.distinct().join(cast_times, "hash", "left")
    return hashes_with_ts.select(
        "file", coalesce(*_index_keys()).alias("key")
    ).distinct()


def _index_keys() -> tuple[Column, Column]:
    """Return a cast's hour and hash keys. Key or file ID collisions only cause extra file reads."""
    return hours_since_epoch("ts").cast("bigint"), xxhash64("hash")
