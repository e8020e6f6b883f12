"""Raw feed responses from providers, stored one per file with only the unmodified body."""

import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    regexp_extract,
    substring_index,
    try_validate_utf8,
    xxhash64,
)

from feedlake.functions.paths import partition_value
from feedlake.sources.filesystem import BINARY_FILE_SCHEMA, FileSystem


@dataclass(frozen=True)
class RawResponses:
    """Responses stored at `<root>/batch_tag=<tag>/provider=<provider>/<response id>.json`.

    Any program can write these files, such as a fetcher that saves each response as it arrives.
    Special characters in partition values are percent-encoded.
    """

    spark: SparkSession
    root: str

    def read(self, tags: Iterable[str] | None = None) -> DataFrame:
        """Read all runs, or only those in `tags`, with the `feed_responses` columns plus `path`.

        `fetched_at` is the file's modification time. Non-numeric file names are hashed to produce
        `response_id`. A non-UTF-8 body becomes null and counts as invalid. Empty files are skipped.
        """
        fs = FileSystem(self.spark, self.root)
        folders = (
            [self.root]
            if tags is None
            else [_folder(self.root, tag) for tag in set(tags)]
        )
        reader = self.spark.read.format("binaryFile").schema(BINARY_FILE_SCHEMA)
        files_df = reader.load(
            list(filter(fs.exists, folders)), recursiveFileLookup=True
        )
        file_name = substring_index("path", "/", -1)
        numeric_id = regexp_extract(file_name, r"^(-?\d+)\.json$", 1).try_cast("bigint")
        modified_at_sql = (
            "to_timestamp_ntz('1970-01-01') + (modificationTime - timestamp_micros(0))"
        )
        return files_df.select(
            coalesce(numeric_id, xxhash64(file_name)).alias("response_id"),
            *(
                partition_value("path", key).alias(key)
                for key in ("provider", "batch_tag")
            ),
            expr(modified_at_sql).alias("fetched_at"),
            try_validate_utf8(col("content").cast("string")).alias("body"),
            "path",
        )

    def write(self, responses: DataFrame) -> int:
        """Write each non-null, non-empty body to a file and return the number written.

        Spark's writers end every row with a newline, so tasks write through PyArrow instead, to any
        file system it supports. Readers never see partial files, and retries are idempotent.
        """
        uri = FileSystem(self.spark, self.root).uri(self.root)

        def write_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            fs, root = pyarrow.fs.FileSystem.from_uri(uri)
            for batch in batches:
                for tag, provider, response_id, body in zip(
                    *batch.to_pydict().values()
                ):
                    folder = f"{_folder(root, tag)}/provider={quote(provider, '')}"
                    fs.create_dir(folder)
                    with fs.open_output_stream(
                        tmp_path := f"{folder}/.{uuid.uuid4().hex}"
                    ) as file:
                        file.write(body)
                    fs.move(tmp_path, f"{folder}/{response_id}.json")
                yield pa.record_batch({"saved": [len(batch)]})

        columns = "batch_tag", "provider", "response_id", col("body").cast("binary")
        counts_df = (
            responses.filter(col("body") != "")
            .select(*columns)
            .mapInArrow(write_batches, "saved long")
        )
        return counts_df.agg(F.sum("saved")).collect()[0][0] or 0


def _folder(root: str, tag: str) -> str:
    return f"{root}/batch_tag={quote(tag, '')}"
