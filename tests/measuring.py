"""Test helpers for checking Spark jobs started, rows scanned or shuffled, and files opened."""

import os
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path
from urllib.parse import unquote, urlparse

from pyspark.sql import DataFrame, SparkSession

from tests.building import session_settings


@contextmanager
def jobs_started(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the IDs of Spark jobs started in the block."""
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    job_ids = []
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids += sc.statusTracker().getJobIdsForGroup(group_id)


@contextmanager
def unreadable(files: Iterable[str | Path]) -> Iterator[None]:
    """Temporarily corrupt the files by zero-filling them, so that any scan of them fails."""
    paths = (
        Path(unquote(urlparse(file).path)) if isinstance(file, str) else file
        for file in files
    )
    original_contents = {path: path.read_bytes() for path in paths}
    assert original_contents
    for path, content in original_contents.items():
        _write_preserving_mtime(path, bytes(len(content)))
    try:
        yield
    finally:
        for path, content in original_contents.items():
            _write_preserving_mtime(path, content)


def count_scanned_rows(df: DataFrame) -> int:
    """Execute `df` and return the number of rows its Parquet scans output after data skipping."""
    return _sum_plan_metric(df, "Scan parquet", "numOutputRows")


def count_shuffled_rows(df: DataFrame) -> int:
    return _sum_plan_metric(df, "Exchange", "shuffleRecordsWritten")


def _write_preserving_mtime(path: Path, content: bytes) -> None:
    original_stat = path.stat()
    path.write_bytes(content)
    os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def _sum_plan_metric(df: DataFrame, operator: str, metric: str) -> int:
    with session_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        (executed_df := df.select("*")).collect()
    nodes = [executed_df._jdf.queryExecution().executedPlan()]
    total = 0
    while nodes:
        children = (node := nodes.pop()).children()
        nodes += [children.apply(i) for i in range(children.size())]
        if node.nodeName().startswith(operator):
            total += node.metrics().apply(metric).value()
    return total
