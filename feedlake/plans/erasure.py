"""Erase users from a store, deleting their rows and all rows that reference their casts.

Cast authorship can no longer be determined once the first table is erased, so the user IDs and cast
hashes are first committed as an erasure request that stays pending until every table is processed.
If a job is interrupted between tables, the next job completes the request, whichever users it is
asked to erase.
"""

import logging
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, lit

from feedlake.functions.cells import NULL_MARKER, parse_truncated_integer
from feedlake.operators.joins import join_dimension
from feedlake.operators.runs import collect_tags
from feedlake.plans import tables
from feedlake.plans.event_index import event_layout
from feedlake.plans.features import enriched_files, label_files
from feedlake.plans.landing import cast_files
from feedlake.plans.progress import source_snapshot_table
from feedlake.sources.store import (
    WriteLayout,
    Store,
    Table,
    source_folder_column,
    source_tag_column,
    tag_of_folder,
)

log = logging.getLogger(__name__)

_USERS_TO_ERASE = Table("erasure_users", "fid bigint")
_CASTS_TO_ERASE = Table("erasure_casts", "hash string")


@dataclass(frozen=True, eq=False)
class ErasureTarget:
    """A stored `table` and its optional user ID and cast hash columns.

    `authored` means each row's user wrote its cast, so the table can be used to resolve authorship.
    A folder's remaining rows are rewritten with `layout` under their original tag.
    """

    table: str
    fid: str | None = "fid"
    hash: str | None = "hash"
    authored: bool = False
    layout: WriteLayout = field(default_factory=WriteLayout)


# The store's copies of warehouse tables.
SOURCE_TARGETS = (
    ErasureTarget("casts", authored=True),
    ErasureTarget("reactions", hash="target_hash"),
    ErasureTarget("feature_rows", authored=True),
    ErasureTarget("cast_embeddings", fid=None),
    ErasureTarget("trending_casts", authored=True),
    ErasureTarget("profiles", hash=None),
)
# Tables derived by the batch jobs. Rejected rows may be malformed, so they do not prove authorship.
DERIVED_TARGETS = (
    ErasureTarget(tables.LANDED_CASTS.name, authored=True),
    ErasureTarget(tables.PUBLISHED_FEATURES.name, authored=True),
    ErasureTarget(tables.REJECTED_FEATURE_ROWS.name),
    ErasureTarget(tables.CAST_ASSIGNMENTS.name, fid=None),
    ErasureTarget(tables.ENGAGEMENT_EVENTS.name, layout=event_layout()),
    ErasureTarget(tables.AUTHOR_TOTALS.name, hash=None),
    ErasureTarget(tables.PROFILE_CHOICES.name, hash=None),
    ErasureTarget(source_snapshot_table(tables.PROFILES).name, hash=None),
)
ERASURE_TARGETS = (*SOURCE_TARGETS, *DERIVED_TARGETS)


@dataclass(frozen=True)
class ErasureResult:
    """The `deleted` row count per table, and the folders that may still contain erased data.

    `leftovers` lists old versions that `Store.purge` could not remove, plus landed, enriched and
    label folders that reference an erased user or cast. These are outputs of earlier runs, so the
    caller is responsible for cleaning them up. Erasure is complete once `leftovers` is empty.
    """

    deleted: dict[str, int]
    leftovers: list[str]


def erase_users(
    store: Store, users: DataFrame, targets: Sequence[ErasureTarget] = ERASURE_TARGETS
) -> ErasureResult:
    """Delete every row that references a `fid` in `users` or one of those users' casts.

    `users` can be any size. Nulls and the null marker never match. String fids match if numeric,
    after truncation to an integer. All other rows are preserved, including duplicates and other
    users' replies. Only folders with matching rows are rewritten, so erasure is idempotent.
    """
    existing_tables = {
        target: table for target in targets if (table := store.as_written(target.table))
    }
    with store.transaction() as txn:
        fids = (
            store.read(_USERS_TO_ERASE).union(users.select("fid")).dropna().distinct()
        )
        fids, hashes = txn.replace(_USERS_TO_ERASE, fids), store.read(_CASTS_TO_ERASE)
        for target in filter(lambda t: t.authored, existing_tables):
            rows = store.read(existing_tables[target])
            cast_authors = rows.select(_user_id(rows, target), target.hash).toDF(
                "fid", "hash"
            )
            hashes = hashes.union(
                join_dimension(cast_authors, fids, "fid", "left_semi").select("hash")
            )
        txn.replace(
            _CASTS_TO_ERASE, hashes.filter(col("hash") != NULL_MARKER).distinct()
        )

    deleted_counts = {
        target.table: _erase_from(store, target, table)
        for target, table in existing_tables.items()
    }
    run_folders = list(_find_affected_run_folders(store))
    with store.transaction() as txn:
        for request_table in (_USERS_TO_ERASE, _CASTS_TO_ERASE):
            txn.drop_folders(request_table, txn.folders(request_table))
    table_names = [
        *(target.table for target in targets),
        _USERS_TO_ERASE.name,
        _CASTS_TO_ERASE.name,
    ]
    return ErasureResult(
        deleted_counts,
        [path for name in table_names for path in store.purge(name)] + run_folders,
    )


def _find_affected_run_folders(store: Store) -> Iterator[str]:
    spark_and_root = store.spark, store.root
    for files, target in (
        (cast_files(*spark_and_root), ErasureTarget("landed")),
        (
            enriched_files(
                *spark_and_root, "fid bigint, hash string, batch_tag string"
            ),
            ErasureTarget("enriched"),
        ),
        (label_files(*spark_and_root), ErasureTarget("labels", fid=None)),
    ):
        if tags := files.tags():
            rows_to_erase = _with_erased_flag(store, files.read(tags), target).filter(
                "_erased"
            )
            yield from map(files.folder, collect_tags(rows_to_erase))


def _erase_from(store: Store, holding: ErasureTarget, table: Table) -> int:
    """Scan only the key columns to find affected folders, then rewrite just those folders."""
    scan_columns = *filter(
        None, [holding.fid, holding.hash]
    ), source_folder_column().alias("_folder")
    rows_to_erase = _with_erased_flag(
        store, store.read(table).select(*scan_columns), holding
    ).filter("_erased")
    # Folders shared with another table are listed with a "../<table>/" prefix.
    folder_paths = {
        re.sub(r"^\.\./[^/]+/", "", folder): folder for folder in store.folders(table)
    }
    counts = {
        folder_paths[folder]: count
        for folder, count in rows_to_erase.groupBy("_folder").count().collect()
    }
    with store.transaction() as txn:
        tagged_folders = set(filter(tag_of_folder, counts))
        for folders, tag in (
            (tagged_folders, col("_tag")),
            (counts.keys() - tagged_folders, None),
        ):
            if folders:
                rows = store.read_folders(table, folders).withColumn(
                    "_tag", source_tag_column()
                )
                retained_rows = _with_erased_flag(store, rows, holding).filter(
                    "NOT _erased"
                )
                txn.append(table, retained_rows, replace(holding.layout, tag=tag))
        txn.drop_folders(table, counts)
    log.info("erased %d rows from %s", num_deleted := sum(counts.values()), table.name)
    return num_deleted


def _with_erased_flag(
    store: Store, rows: DataFrame, holding: ErasureTarget
) -> DataFrame:
    """Add the `_erased` flag. Requests too large to broadcast are joined with hot keys salted."""
    join_keys = {_USERS_TO_ERASE: _user_id(rows, holding)} if holding.fid else {}
    join_keys |= {_CASTS_TO_ERASE: col(holding.hash)} if holding.hash else {}
    rows = rows.withColumn("_erased", lit(False))
    for request_table, join_key in join_keys.items():
        keys_to_erase = (
            store.read(request_table).toDF("_key").withColumn("_listed", lit(True))
        )
        joined = join_dimension(
            rows.withColumn("_key", join_key), keys_to_erase, "_key", "left"
        )
        rows = joined.withColumn("_erased", col("_erased") | isnotnull("_listed"))
        rows = rows.drop("_key", "_listed")
    return rows


def _user_id(rows: DataFrame, holding: ErasureTarget) -> Column:
    is_string = dict(rows.dtypes)[holding.fid] == "string"
    return parse_truncated_integer(holding.fid) if is_string else col(holding.fid)
