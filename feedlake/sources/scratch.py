"""Materialize and cache intermediate results that must survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def scratch_folder(spark: SparkSession, label: str) -> str:
    """An unused path inside the shared folder that `spark.checkpoint.dir` names."""
    return f"{_get_scratch_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to shared storage and read it back, so that it is computed only once.

    This truncates the lineage of iterative jobs and gives the planner the actual result size,
    whereas `checkpoint()` would carry over estimates that multiply with every join.
    """
    path = scratch_folder(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for reuse within the context. Blocks are recomputed on executor loss."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="feedlake-"))
    return sc.getCheckpointDir()
