"""Transactional Parquet tables, committed atomically with the record of completed runs.

Parquet cannot be updated in place, and a run must never increment a counter twice. Every write
therefore goes to a new folder, and a small commit file, published by atomic rename, lists the
current folders of each table and the completed runs of each step. A job that fails before the
rename leaves no visible changes. Only `purge` deletes data. A store supports one writer at a time.
"""

import copy
import json
import logging
import posixpath
import re
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import regexp_extract
from pyspark.sql.types import StructType

from feedlake.functions.paths import file_path, partition_value, parse_partition_value
from feedlake.sources.filesystem import FileSystem, StorageUsage
from feedlake.sources.metrics import ObservedMetrics
from feedlake.sources.own_folders import new_managed_folder, remove_if_managed
from feedlake.sources.schemas import get_added_columns
from feedlake.sources.scratch import scratch_folder

log = logging.getLogger(__name__)

_RUN, _PART = "run", "run_part"
# Matches a write's folder, or a tag partition inside it, relative to the table folder.
_DATA_FOLDER_PATTERN = rf"\d{{10}}-[0-9a-f]{{32}}(/{_RUN}=[^/]*)?"


@dataclass(frozen=True)
class Table:
    """The name and DDL schema of a stored table.

    A `by_tag` table is partitioned by a non-null `batch_tag`, so each run can be read, replaced
    or dropped without scanning the others. An `evolving` table supports schema evolution: new
    columns are added on write and are null in existing rows.
    """

    name: str
    schema: str
    by_tag: bool = False
    evolving: bool = False


@dataclass(frozen=True)
class WriteLayout:
    """Partitioning, sort order and Parquet options for a write.

    Rows are partitioned into folders by `tag`, then into separate files by `part`. Large parts
    are split across files unless `one_file_each` is set, in which case the caller must size them.
    Files are sorted by `order` and written with the Parquet `options`.
    """

    tag: Column | None = None
    part: Column | None = None
    one_file_each: bool = False
    order: tuple[str, ...] = ()
    options: Mapping[str, str] = field(default_factory=dict)


class ConcurrentCommitError(RuntimeError):
    """Another writer committed after this store was opened."""


def tag_of_folder(folder: str) -> str:
    """Return the tag of a data folder, or an empty string if it has none."""
    return parse_partition_value(folder, _RUN)


def source_folder_column() -> Column:
    """Return the source data folder of each row read directly from a store."""
    return regexp_extract(file_path(), f".*/({_DATA_FOLDER_PATTERN})/", 1)


def source_tag_column() -> Column:
    """Return the source folder's tag for each row read directly from a store."""
    return partition_value(source_folder_column(), _RUN)


class _StoreSnapshot:
    """A read view of the tables under `root` for a given store state."""

    def __init__(self, spark: SparkSession, root: str, fs: FileSystem, state: dict):
        self.spark = spark
        self.root = root
        self._files = fs
        self._state = state

    def has(self, table: Table) -> bool:
        return table.name in self._state["folders"]

    def read(self, table: Table, tags: Iterable[str] | None = None) -> DataFrame:
        """Read the table, optionally limited to `tags`. An unwritten table reads as empty."""
        return self.read_folders(table, self.folders(table, tags))

    def tags(self, table: Table) -> list[str]:
        """Return the sorted tags that have rows in a tag-partitioned table."""
        return sorted(set(map(tag_of_folder, self.folders(table))))

    def folders(self, table: Table, tags: Iterable[str] | None = None) -> list[str]:
        """Return the table's data folders, oldest first, optionally limited to `tags`."""
        folders = self._state["folders"].get(table.name, [])
        if tags is None:
            return list(folders)
        if not table.by_tag:
            raise ValueError(f"{table.name} is not kept by tag")
        requested_tags = set(tags)
        return [folder for folder in folders if tag_of_folder(folder) in requested_tags]

    def read_folders(self, table: Table, folders: Iterable[str]) -> DataFrame:
        reader = self.spark.read.schema(self._schema(table))
        return reader.parquet(*self._paths(table, folders), recursiveFileLookup=True)

    def usage(self, table: Table, folders: Iterable[str]) -> StorageUsage:
        """Return the file count and byte size of the given folders without reading data."""
        return self._files.usage(*self._paths(table, folders))

    def as_written(self, name: str) -> Table | None:
        """Return the named table with the merged schema of its files, or None if it has none."""
        if not (
            paths := self._paths(
                schemaless := Table(name, ""), self.folders(schemaless)
            )
        ):
            return None
        df = self.spark.read.parquet(*paths, recursiveFileLookup=True, mergeSchema=True)
        return Table(name, df.schema.toDDL())

    def mark(self, name: str) -> int | None:
        """Return a stream or incremental job's high-water mark, set by `Transaction.advance`."""
        return self._state["marks"].get(name)

    def _schema(self, table: Table) -> str:
        return self._state.get("schemas", {}).get(table.name, table.schema)

    def _paths(self, table: Table, folders: Iterable[str]) -> list[str]:
        return [f"{self.root}/{table.name}/{folder}" for folder in folders]


class Store(_StoreSnapshot):
    """The tables under `root` as of opening, plus any commits made through this instance."""

    def __init__(self, spark: SparkSession, root: str):
        empty_state = {"folders": {}, "finished": {}, "marks": {}}
        super().__init__(spark, root, FileSystem(spark, root), empty_state)
        latest_commit = max(self._files.names_in(f"{root}/commits"), default=None)
        self.version = int(latest_commit.removesuffix(".json")) if latest_commit else 0
        if latest_commit:
            self._state = json.loads(
                self._files.read_text(self._commit_path(self.version))
            )

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Store":
        """Create an empty store in the session's shared scratch folder."""
        return cls(spark, scratch_folder(spark, "store"))

    def pending(self, step: str, tags: Iterable[str]) -> list[str]:
        """Return the sorted, distinct tags for which `step` has not been committed."""
        return sorted(set(tags).difference(self._state["finished"].get(step, ())))

    def seed(self, table: Table, df: DataFrame) -> None:
        """Initialize a table from `df` unless it already exists."""
        if not self.has(table):
            self.replace(table, df)

    def replace(self, table: Table, df: DataFrame) -> None:
        """Overwrite a table in a separate transaction."""
        with self.transaction() as changes:
            changes.replace(table, df)

    @contextmanager
    def transaction(self) -> Iterator["Transaction"]:
        """Open a transaction that commits atomically if the block exits without an error."""
        state = copy.deepcopy(self._state)
        yield Transaction(self, state)
        if state != self._state:
            self._commit(state)

    def purge(self, name: str) -> list[str]:
        """Delete a table's old versions and uncommitted writes, if this process wrote them.

        Returns the remaining paths for manual cleanup. These include folders that were retained
        because another table still references them. Call this between transactions, once no
        reader is using an older commit.
        """
        folders_by_table = {
            table_name: {
                posixpath.normpath(f"{table_name}/{folder}") for folder in folders
            }
            for table_name, folders in self._state["folders"].items()
        }
        referenced, shared = folders_by_table.pop(name, set()), set().union(
            *folders_by_table.values()
        )
        shared |= set(map(posixpath.dirname, shared))
        return [
            f"{self.root}/{folder}"
            for folder in sorted(self._unlisted(name, referenced))
            if folder in shared
            or not remove_if_managed(self._files, f"{self.root}/{folder}")
        ]

    def _unlisted(self, folder: str, referenced: set[str]) -> Iterator[str]:
        """Yield the topmost unreferenced data folders that contain no referenced folder."""
        parents = set(map(posixpath.dirname, referenced))
        for name in self._files.names_in(f"{self.root}/{folder}"):
            if (child := f"{folder}/{name}") in parents:
                yield from self._unlisted(
                    child, {path for path in referenced if path.startswith(child)}
                )
            elif child not in referenced and re.fullmatch(
                f".*/{_DATA_FOLDER_PATTERN}", child
            ):
                yield child

    def _commit(self, state: dict) -> None:
        try:
            self._files.publish_text(
                self._commit_path(self.version + 1),
                json.dumps(state),
                draft=f"{self.root}/drafts/{uuid.uuid4().hex}.json",
            )
        except FileExistsError as exc:
            raise ConcurrentCommitError(
                f"{self.root} has changed; reopen it and retry"
            ) from exc
        self.version += 1
        self._state = state

    def _commit_path(self, version: int) -> str:
        return f"{self.root}/commits/{version:010d}.json"


class Transaction(_StoreSnapshot):
    """Staged writes, visible only within the transaction until the store commits them."""

    def __init__(self, store: Store, state: dict):
        super().__init__(store.spark, store.root, store._files, state)
        self._version = store.version + 1
        self._folders = state["folders"]
        self._finished = state["finished"]
        self._marks = state["marks"]

    def append(
        self, table: Table, df: DataFrame, layout: WriteLayout | None = None
    ) -> DataFrame:
        """Append `df` and return the written rows so that later steps need not recompute them."""
        folders, num_rows = self._write(table, df, layout)
        if num_rows:
            self._folders.setdefault(table.name, []).extend(folders)
        return self.read_folders(table, folders)

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite the table and return the written rows. `df` may read from the same table."""
        self._folders[table.name], _ = self._write(table, df, None)
        return self.read(table)

    def drop_tags(self, table: Table, tags: Iterable[str]) -> None:
        """Drop partitions from a tag-partitioned table. This only changes metadata."""
        self.drop_folders(table, self.folders(table, tags))

    def drop_folders(self, table: Table, folders: Iterable[str]) -> None:
        """Drop folders from a table. This only changes metadata."""
        if dropped := set(folders):
            self._folders[table.name] = [
                folder for folder in self.folders(table) if folder not in dropped
            ]

    def copy(self, source: Table, target: Table) -> None:
        """Make `target` a shallow clone of `source` that shares its current files."""
        self._folders[target.name] = [
            f"../{source.name}/{folder}" for folder in self.folders(source)
        ]

    def finish(self, step: str, tags: Iterable[str]) -> None:
        """Mark `step` as completed for the given runs."""
        if completed_tags := sorted({*self._finished.get(step, ()), *tags}):
            self._finished[step] = completed_tags

    def advance(self, name: str, position: int | None) -> int | None:
        """Advance a high-water mark monotonically and return its current value."""
        if position is not None:
            self._marks[name] = max(position, self._marks.get(name, position))
        return self._marks.get(name)

    def _write(
        self, table: Table, df: DataFrame, layout: WriteLayout | None
    ) -> tuple[list[str], int]:
        """Write `df` and return the new folders and the row count observed during the write."""
        layout = layout or WriteLayout(F.col("batch_tag") if table.by_tag else None)
        partition_cols = {_RUN: layout.tag, _PART: layout.part}
        partition_cols = {
            name: col.cast("string")
            for name, col in partition_cols.items()
            if col is not None
        }
        schema = self._schema_for(table, df)
        for name in partition_cols:
            schema.add(name, "string")
        # Partition on extra columns so files keep full rows and any folders can be read together.
        df = df.withColumns(partition_cols).to(schema)
        if partition_cols:
            df = df.hint(
                "repartition" if layout.one_file_each else "rebalance", *partition_cols
            )
        metrics = ObservedMetrics(df)
        df = (
            metrics.rows.sortWithinPartitions(*partition_cols, *layout.order)
            if layout.order
            else metrics.rows
        )
        path = new_managed_folder(f"{self.root}/{table.name}", f"{self._version:010d}")
        df.write.options(**layout.options).parquet(
            path, partitionBy=list(partition_cols) or None
        )
        log.info("wrote %d rows to %s", num_rows := metrics.figures["rows"], table.name)
        folder = posixpath.basename(path)
        if layout.tag is None:
            return [folder], num_rows
        names = sorted(self._files.names_in(path))
        return [
            f"{folder}/{name}" for name in names if name.startswith(f"{_RUN}=")
        ], num_rows

    def _schema_for(self, table: Table, df: DataFrame) -> StructType:
        """Return the table schema, first adding new columns from `df` if the table is evolving."""
        schema = StructType.fromDDL(self._schema(table))
        if table.evolving and (added_fields := get_added_columns(schema, df.schema)):
            schema = StructType([*schema, *added_fields])
            self._state.setdefault("schemas", {})[table.name] = schema.toDDL()
        return schema
