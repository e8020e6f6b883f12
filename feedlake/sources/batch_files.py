"""File datasets partitioned by run, used to pass output between pipeline stages."""

from collections.abc import Iterable
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from feedlake.functions.paths import parse_partition_value
from feedlake.sources.filesystem import FileSystem

_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}

# Spark's CSV defaults trim spaces, escape with backslashes and rewrite carriage returns. These
# options produce standard quoted CSV that round-trips any text, except that '' and null are
# indistinguishable.
FORMAT_OPTIONS = {
    "csv": {
        "header": "true",
        "escape": '"',
        "charToEscapeQuoteEscaping": '"',
        "multiLine": "true",
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "enforceSchema": "false",
        "mode": "FAILFAST",
        # Multiline CSV is not splittable, so a single task reads each file.
        "maxRecordsPerFile": "100000",
        **_TIMESTAMP_OPTIONS,
    },
    "json": {"mode": "FAILFAST", **_TIMESTAMP_OPTIONS},
    "parquet": {},
}


@dataclass(frozen=True)
class BatchFiles:
    """A dataset under `<root>/batch_tag=<tag>/`, subpartitioned by any `subfolders` columns.

    `schema` lists all columns, including `batch_tag`. It is optional for Parquet; if it is
    omitted, all input columns are written.
    """

    spark: SparkSession
    root: str
    schema: str | None = None
    format: str = "parquet"
    subfolders: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names if self.schema else ["*"]

    def folder(self, tag: str) -> str:
        if "/" in tag:
            raise ValueError(f"not a tag: {tag!r}")
        return f"{self.root}/batch_tag={tag}"

    def tags(self) -> list[str]:
        """Return the sorted batch tags of the existing partitions."""
        names = FileSystem(self.spark, self.root).names_in(self.root)
        return sorted(
            filter(
                None, (parse_partition_value(f"/{name}", "batch_tag") for name in names)
            )
        )

    def replace(
        self, df: DataFrame, tags: Iterable[str] = (), rebalance: bool = True
    ) -> None:
        """Overwrite the `batch_tag` partitions present in `df`, leaving the others unchanged.

        Partitions listed in `tags` are also overwritten, and emptied if `df` has no rows for them.
        If `df` is already partitioned by run, disable `rebalance` to avoid a shuffle.
        """
        df = df.select(*self.columns)
        stale_tags = self._losing_folders(df, tags)
        writer = self._writer(df, "batch_tag", *self.subfolders, rebalance=rebalance)
        writer.option("partitionOverwriteMode", "dynamic").save(
            self.root, mode="overwrite"
        )
        for tag in stale_tags:
            batch_df = df.filter(col("batch_tag") == tag).drop("batch_tag")
            writer = self._writer(batch_df, *self.subfolders).option(
                "partitionOverwriteMode", "static"
            )
            writer.save(self.folder(tag), mode="overwrite")

    def copy_from(self, source: Self, tags: Iterable[str]) -> None:
        """Overwrite the given runs that exist in `source`, file by file and without a shuffle."""
        df = source.read(tags).select(*self.columns)
        writer = self._writer(df, "batch_tag", *self.subfolders, rebalance=False)
        writer.option("partitionOverwriteMode", "dynamic").save(
            self.root, mode="overwrite"
        )

    def append(self, df: DataFrame) -> None:
        """Append rows to their partitions without deduplicating."""
        writer = self._writer(df.select(*self.columns), "batch_tag", *self.subfolders)
        writer.save(self.root, mode="append")

    def read(self, tags: Iterable[str] | None = None) -> DataFrame:
        """Read all runs, or only those in `tags` without listing any other partition."""
        if tags is not None:
            paths = [self.folder(tag) for tag in self._stored(tags)]
        else:
            paths = (
                [self.root]
                if FileSystem(self.spark, self.root).exists(self.root)
                else []
            )
        reader = self.spark.read.format(self.format).options(
            **FORMAT_OPTIONS[self.format]
        )
        if paths:
            reader = reader.option("basePath", self.root)
        if self.schema:
            reader = reader.schema(self.schema)
        return reader.load(paths).select(*self.columns)

    def paths(self, tags: Iterable[str] | None = None) -> list[str]:
        """List the files of all runs, or only of `tags`, for readers that assume no schema."""
        fs = FileSystem(self.spark, self.root)
        folders = [self.root] if tags is None else map(self.folder, sorted(set(tags)))
        return [path for folder in folders for path in fs.files_under(folder)]

    def _writer(
        self, df: DataFrame, *partition_cols: str, rebalance: bool = True
    ) -> DataFrameWriter:
        # Rebalancing writes a small run as one file and splits a large one across many tasks.
        output_df = df.hint("rebalance", *partition_cols) if rebalance else df
        writer = output_df.write.partitionBy(*partition_cols)
        return writer.format(self.format).options(**FORMAT_OPTIONS[self.format])

    def _stored(self, tags: Iterable[str]) -> list[str]:
        fs = FileSystem(self.spark, self.root)
        return [tag for tag in sorted(set(tags)) if fs.exists(self.folder(tag))]

    def _losing_folders(self, df: DataFrame, tags: Iterable[str]) -> set[str]:
        """Return the tags of stored runs that have a partition with no incoming rows.

        A dynamic overwrite would leave these stale partitions in place.
        """
        if not FileSystem(self.spark, self.root).exists(self.root):
            return set()
        if not (
            stored_tags := self._stored(
                [*tags, *(_collect_batch_tags(df) if self.subfolders else ())]
            )
        ):
            return set()
        if not self.subfolders:
            return set(stored_tags) - _collect_batch_tags(df)
        partition_cols = ["batch_tag", *self.subfolders]
        return _collect_batch_tags(
            self.read(stored_tags)
            .select(*partition_cols)
            .subtract(df.select(*partition_cols))
        )


def _collect_batch_tags(df: DataFrame) -> set[str]:
    return {tag for (tag,) in df.select("batch_tag").distinct().collect()}
