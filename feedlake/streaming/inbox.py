"""The landing directory for streaming input files."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from feedlake.sources.filesystem import BINARY_FILE_SCHEMA, FileSystem
from feedlake.sources.warehouse import SCHEMAS

# The only table delivered as CSV, in one `batch_tag=<tag>` folder per run. All others are Parquet.
WORKER_FILES = "feature_rows"


@dataclass(frozen=True)
class Inbox:
    """A streaming file source that reads each table recursively from `<root>/<table>/`.

    Files must be fully written before they are moved in. A folder moved in atomically is read in
    a single micro-batch.
    """

    spark: SparkSession
    root: str

    def folder(self, table: str) -> str:
        return f"{self.root}/{table}"

    def stream(self, table: str) -> DataFrame:
        """Stream the table's rows, or only the `path` of worker files, whose schemas vary."""
        FileSystem(self.spark, self.root).make_folder(folder := self.folder(table))
        reader = self.spark.readStream.option("recursiveFileLookup", "true")
        if table == WORKER_FILES:
            return (
                reader.format("binaryFile")
                .schema(BINARY_FILE_SCHEMA)
                .load(folder)
                .select("path")
            )
        return reader.schema(SCHEMAS[table]).parquet(folder)
