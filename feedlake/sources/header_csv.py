"""Read CSV files that may have different headers or contain corrupt data.

Spark applies one schema by position to all files in a scan, so headers are read first and files are
scanned in groups with the same header. A record that does not match its header does not fail the
scan: it is returned as raw text so that the caller can decide how to handle the file.

Quoted fields may contain line breaks, so in general a single task must parse each file. Large files
are therefore first checked, in parallel, for lines that are not complete records. Files with no
such lines are read in splits; the rest are repartitioned after parsing.
"""

import csv
import io
import re
from collections import defaultdict
from collections.abc import Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bool_and, col, expr, get, struct

from feedlake.functions.cells import null_if_empty
from feedlake.functions.paths import as_literal, file_path
from feedlake.sources.batch_files import FORMAT_OPTIONS
from feedlake.sources.filesystem import FileSystem

_MAX_HEADER_BYTES = 64 * 1024
_PARALLEL_OPENS = 8
# Files up to this size are processed by a single task.
_MAX_WHOLE_BYTES = 16 * 1024 * 1024
_FIELD_PATTERN = r'(?:"(?:[^"\r\x00]++|"")*+"|[^",\r\x00]*+)'
# Excludes whitespace-only records, which a line-by-line read would drop.
_RECORD_PATTERN = rf"(?:(?![\x00-\x20]++\z){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)?"
# Non-retryable errors that indicate corrupt content rather than a file system failure.
_CORRUPT_FILE_ERROR_PATTERN = re.compile(
    "ChecksumException|ZipException|TextParsingException|MALFORMED_CSV_RECORD"
    "|Unexpected end of input stream|not a gzip file"
)


@dataclass(frozen=True)
class CsvHeader:
    """A file's column `names` (none if it is empty or corrupt) and whether lines end in CRLF."""

    names: tuple[str, ...]
    crlf: bool = False


def read_headers(
    spark: SparkSession, paths: list[str], reserved: Iterable[str] = ()
) -> dict[str, CsvHeader]:
    """Read each file's header from its first bytes. All paths must be on the same file system.

    Empty, `reserved` or duplicate names (case-insensitive) get their zero-based index as a suffix.
    """
    if not paths:
        return {}
    fs, reserved = FileSystem(spark, paths[0]), {"", *reserved}
    with ThreadPoolExecutor(_PARALLEL_OPENS) as pool:
        headers = pool.map(lambda path: _read_header(fs, path, reserved), paths)
        return dict(zip(paths, headers))


def get_corrupt_file_path(error: Exception) -> str | None:
    """Return the path of the unparseable file that failed a scan, or None for other errors."""
    match = re.search(r"FAILED_READ_FILE.*? while reading file (\S+?)\.\s", str(error))
    return (
        unquote(match[1])
        if match and _CORRUPT_FILE_ERROR_PATTERN.search(str(error))
        else None
    )


def column_names(headers: Iterable[CsvHeader]) -> list[str]:
    """Return column names deduplicated case-insensitively, in first-seen order and casing."""
    canonical_names = {}
    for header in dict.fromkeys(headers):
        for name in header.names:
            canonical_names.setdefault(name.lower(), name)
    return list(canonical_names.values())


class CsvRecords:
    """The records of a set of CSV files, exposed as `rows`. Use `cell` to select a column by name.

    Each row includes its source file `path`. `raw` holds the original text of a record whose field
    count does not match its header, and is null otherwise.
    """

    def __init__(self, spark: SparkSession, headers: Mapping[str, CsvHeader]):
        self._spark = spark
        self._names = [name.lower() for name in column_names(headers.values())]
        headers = {path: header for path, header in headers.items() if header.names}
        large_file_sizes = _get_large_file_sizes(spark, list(headers))
        uncompressed = [
            path
            for path in large_file_sizes
            if not FileSystem(spark, path).is_compressed(path)
        ]
        splittable = self._splittable({path: headers[path] for path in uncompressed})
        groups, scans = defaultdict(list), []
        for path, header in headers.items():
            groups[header, path in large_file_sizes, path in splittable].append(path)
        for (header, is_large, is_splittable), paths in groups.items():
            scan = self._scan(header, paths, is_splittable)
            if is_large and not is_splittable:
                scan = scan.repartition(
                    sum(map(large_file_sizes.get, paths)) // _MAX_WHOLE_BYTES + 1
                )
            scans.append(scan)
        self.rows = reduce(DataFrame.union, scans or [self._scan(CsvHeader(("",)), [])])

    def cell(self, name: str) -> Column:
        """Return the named column as a string, or null if it is empty or missing from the file."""
        index = (
            self._names.index(name.lower())
            if name.lower() in self._names
            else len(self._names)
        )
        return null_if_empty(get("cells", index)).alias(name)

    def _splittable(self, headers: Mapping[str, CsvHeader]) -> set[str]:
        """Return the paths of files in which every line is a complete record or empty."""
        splittable = set()
        for crlf, line_ending in ((False, ""), (True, r"\r?")):
            if paths := [
                as_literal(path)
                for path, header in headers.items()
                if header.crlf == crlf
            ]:
                is_complete = col("value").rlike(rf"\A{_RECORD_PATTERN}{line_ending}\z")
                text_df = self._spark.read.text(
                    paths, lineSep="\n", recursiveFileLookup=True
                )
                lines_df = text_df.select(
                    struct("_metadata.file_path").alias("_metadata"), "value"
                )
                files_df = lines_df.groupBy("_metadata").agg(
                    bool_and(is_complete).alias("is_whole")
                )
                splittable_df = files_df.filter("is_whole").select(file_path())
                splittable.update(path for (path,) in splittable_df.collect())
        return splittable

    def _scan(
        self, header: CsvHeader, paths: list[str], is_splittable: bool = False
    ) -> DataFrame:
        aliases = {name.lower(): f"c{index}" for index, name in enumerate(header.names)}
        options = FORMAT_OPTIONS["csv"] | {
            "mode": "PERMISSIVE",
            "columnNameOfCorruptRecord": "raw",
            "enforceSchema": "true",
            "multiLine": str(not is_splittable),
            "columnPruning": "false",
        }
        if header.crlf:
            del options["lineSep"]
        schema = ", ".join(f"{name} string" for name in [*aliases.values(), "raw"])
        df = (
            self._spark.read.schema(schema)
            .options(**options)
            .csv(list(map(as_literal, paths)))
        )
        columns_sql = ", ".join(aliases.get(name, "NULL") for name in self._names)
        cells = expr(f"array({columns_sql})").cast("array<string>")
        return df.select(file_path().alias("path"), "raw", cells.alias("cells"))


def _get_large_file_sizes(spark: SparkSession, paths: list[str]) -> dict[str, int]:
    """Return the size in bytes of each file that is too large for a single task."""
    if not paths:
        return {}
    fs = FileSystem(spark, paths[0])
    with ThreadPoolExecutor(_PARALLEL_OPENS) as pool:
        sizes = dict(zip(paths, pool.map(fs.size, paths)))
    return {path: size for path, size in sizes.items() if size > _MAX_WHOLE_BYTES}


def _read_header(fs: FileSystem, path: str, reserved: set[str]) -> CsvHeader:
    try:
        head = fs.read_start(path, _MAX_HEADER_BYTES).decode("utf-8-sig", "replace")
    except Py4JJavaError as error:
        if not _CORRUPT_FILE_ERROR_PATTERN.search(str(error)):
            raise
        return CsvHeader(())
    names, used_names = [], set(reserved)
    for index, name in enumerate(
        next(filter(None, csv.reader(io.StringIO(head, ""))), [])
    ):
        while name.lower() in used_names:
            name = f"{name}_{index}"
        names.append(name)
        used_names.add(name.lower())
    return CsvHeader(tuple(names), head.partition("\n")[0].endswith("\r"))
