"""Validate and publish the worker's feature files, handling varying schemas and malformed input.

Each run's file is stored in a `batch_tag=<tag>` partition directory, in one or more parts. It is
either published in full or rejected in full with the first applicable reason:

- 'header': the `fid`, `category` or `topic` column is missing;
- 'record': a record's field count differs from the header's (e.g. a truncated file), or the file
  cannot be read completely;
- 'value': a numeric field does not contain a valid number; see `feature_files.check_rows`.
"""

import logging
from collections.abc import Iterable, Mapping
from typing import NamedTuple

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_distinct, isnotnull, when

from feedlake.functions.paths import partition_value, parse_partition_value
from feedlake.operators.bounds import collect_at_most
from feedlake.operators.feature_files import check_rows, coerce_rows, validate_files
from feedlake.operators.runs import MAX_RUNS, filter_by_tags
from feedlake.plans.tables import (
    FEATURE_FILE_REPORTS,
    PUBLISHED_FEATURES,
    REJECTED_FEATURE_ROWS,
)
from feedlake.sources.batch_files import BatchFiles
from feedlake.sources.catalog import append_runs
from feedlake.sources.header_csv import (
    CsvHeader,
    CsvRecords,
    column_names,
    get_corrupt_file_path,
    read_headers,
)
from feedlake.sources.scratch import cached
from feedlake.sources.store import Store, Table
from feedlake.sources.warehouse import SCHEMAS

log = logging.getLogger(__name__)

REQUIRED_COLUMNS = ("fid", "category", "topic")

_STANDARD_COLUMNS = ("row_id", "hash", "lang", *REQUIRED_COLUMNS)


class _Rejection(NamedTuple):
    """The reason a run was rejected before row validation; `refused` is None if it was not."""

    refused: str | None = None
    detail: str | None = None


def worker_files(spark: SparkSession, root: str) -> BatchFiles:
    """Return the enrichment worker's output: all-string CSV with a header, partitioned by run."""
    return BatchFiles(spark, f"{root}/worker_features", SCHEMAS["feature_rows"], "csv")


def publish_feature_files(
    store: Store, paths: Iterable[str], table: str | None = None
) -> None:
    """Append each valid run to the catalog `table`, or to the store's feature table by default.

    Columns are matched by name. Extra columns are kept as strings and added to the table schema.
    Each run is published only once. A rejected run is reported with its invalid records, does not
    block other runs, and can be resubmitted after it has been corrected.
    """
    tag_by_path = {path: parse_partition_value(path, "batch_tag") for path in paths}
    if untagged_paths := [path for path, tag in tag_by_path.items() if not tag]:
        log.warning(
            "%d files lie in no run's folder, the first is %s",
            len(untagged_paths),
            untagged_paths[0],
        )
    if not (
        tags := set(
            get_unpublished_tags(store, filter(None, tag_by_path.values()), table)
        )
    ):
        return
    pending_paths = [path for path, tag in tag_by_path.items() if tag in tags]
    headers = read_headers(store.spark, pending_paths, reserved=["batch_tag"])
    rejections = dict.fromkeys(sorted(tags), _Rejection())
    for path, header in headers.items():
        if missing := _missing_columns(header):
            rejections[tag_by_path[path]] = _Rejection(
                "header", f"{path} has no {missing}"
            )
    while True:
        accepted_headers = {
            path: header
            for path, header in headers.items()
            if not rejections[tag_by_path[path]].refused
        }
        try:
            return _validate_and_publish(store, accepted_headers, rejections, table)
        except (Py4JJavaError, PySparkException) as error:
            tag = parse_partition_value(
                path := get_corrupt_file_path(error) or "", "batch_tag"
            )
            if tag not in rejections or rejections[tag].refused:
                raise
            rejections[tag] = _Rejection("record", f"{path} cannot be read to its end")


def get_unpublished_tags(
    store: Store, tags: Iterable[str], table: str | None = None
) -> list[str]:
    """Return the tags of the runs that `publish_feature_files` has not yet appended to `table`."""
    return store.pending(_step_name(table), tags)


def publishing_report(store: Store) -> DataFrame:
    """Return each feature file's validation result and its counts in the store's feature table."""
    published_counts = (
        store.read(PUBLISHED_FEATURES)
        .groupBy("batch_tag")
        .agg(
            count("*").alias("num_published"),
            count("category").alias("num_categorised"),
            count_distinct("fid").alias("num_authors"),
        )
    )
    file_reports = store.read(FEATURE_FILE_REPORTS).select(
        "batch_tag", "num_rows", "valid"
    )
    return file_reports.join(published_counts, "batch_tag", "left").fillna(0)


def _validate_and_publish(
    store: Store,
    headers: Mapping[str, CsvHeader],
    rejections: Mapping[str, _Rejection],
    table: str | None,
) -> None:
    """Validate the files in `headers`, then commit valid runs and a report per submitted run."""
    records = CsvRecords(store.spark, headers)
    tags = list(rejections)

    def write_report(report_table: Table, df: DataFrame) -> DataFrame:
        """Append report rows, rewriting earlier reports only if a rejected file is resubmitted."""
        if store.pending(FEATURE_FILE_REPORTS.name, tags) != tags:
            txn.replace(
                report_table,
                store.read(report_table).filter(~col("batch_tag").isin(tags)),
            )
        return txn.append(report_table, df)

    with cached(_check_records(records)) as checked, store.transaction() as txn:
        valid_tags = _log_and_list_valid(
            write_report(FEATURE_FILE_REPORTS, _verdicts(checked, rejections))
        )
        write_report(REJECTED_FEATURE_ROWS, checked.filter("is_bad").hint("rebalance"))
        txn.finish(FEATURE_FILE_REPORTS.name, tags)
        valid_headers = (
            header
            for path, header in headers.items()
            if parse_partition_value(path, "batch_tag") in valid_tags
        )
        extra_columns = [
            name
            for name in column_names(valid_headers)
            if name.lower() not in _STANDARD_COLUMNS
        ]
        valid_rows = coerce_rows(
            filter_by_tags(checked, valid_tags), *map(records.cell, extra_columns)
        )
        if table:
            append_runs(valid_rows, table, f"{store.root}/tables/{table}")
        else:
            txn.append(PUBLISHED_FEATURES, valid_rows)
        txn.finish(_step_name(table), valid_tags)


def _step_name(table: str | None) -> str:
    return f"publish to {table}" if table else PUBLISHED_FEATURES.name


def _missing_columns(header: CsvHeader) -> str:
    names = set(map(str.lower, header.names))
    return ", ".join(name for name in REQUIRED_COLUMNS if name not in names)


def _check_records(records: CsvRecords) -> DataFrame:
    """Extract the standard columns by name and add the validation flags from `check_rows`."""
    raw_columns = {name: records.cell(name) for name in _STANDARD_COLUMNS}
    row_id = raw_columns["row_id"].try_cast("bigint")
    columns = raw_columns | {
        "row_id": row_id,
        "batch_tag": partition_value("path", "batch_tag"),
    }
    is_malformed = isnotnull("raw") | (
        raw_columns["row_id"].isNotNull() & row_id.isNull()
    )
    checked = check_rows(records.rows.withColumns(columns))
    return checked.withColumn("is_bad", col("is_bad") | is_malformed)


def _verdicts(checked: DataFrame, rejections: Mapping[str, _Rejection]) -> DataFrame:
    """Return one validation result per submitted run, including runs whose file has no records."""
    reasons = (pa.array(column, pa.string()) for column in zip(*rejections.values()))
    submitted_runs = pa.table(
        [list(rejections), *reasons], ["batch_tag", *_Rejection._fields]
    )
    error_counts = validate_files(checked, count("raw").alias("bad_records"))
    file_reports = checked.sparkSession.createDataFrame(submitted_runs).join(
        error_counts, "batch_tag", "left"
    )
    row_level_reason = when(col("bad_records") > 0, "record").when(
        ~col("valid"), "value"
    )
    rejection_reason = coalesce("refused", row_level_reason)
    return file_reports.withColumns(
        {"refused": rejection_reason, "valid": rejection_reason.isNull()}
    )


def _log_and_list_valid(reports: DataFrame) -> set[str]:
    report_rows = collect_at_most(reports, MAX_RUNS, "feature files")
    for report in report_rows:
        if report.valid:
            log.info("publishing %d rows of %s", report.num_rows or 0, report.batch_tag)
        else:
            log.warning("refusing %s for a bad %s", report.batch_tag, report.refused)
    return {report.batch_tag for report in report_rows if report.valid}
