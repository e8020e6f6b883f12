"""Extract each run's casts, validate the row count and land them as CSV."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from feedlake.operators.runs import (
    Run,
    assign_runs,
    create_runs_df,
    collect_tags,
    get_run_tags,
)
from feedlake.sources.batch_files import BatchFiles
from feedlake.sources.warehouse import SCHEMAS

log = logging.getLogger(__name__)

# Fewer rows than this in a two-hour window means the warehouse is lagging.
MIN_ROWS = 1_000


def cast_files(spark: SparkSession, root: str) -> BatchFiles:
    """Return the landed cast files: CSV with headers, partitioned by run."""
    return BatchFiles(
        spark, f"{root}/casts", "batch_tag string, " + SCHEMAS["casts"], "csv"
    )


def read_landed_casts(files: BatchFiles) -> DataFrame:
    """Read landed casts from CSV. Empty fields become null, except `hash`, which stays empty."""
    return files.read().fillna("", "hash")


def check_sizes(
    casts: DataFrame, runs: list[Run], min_rows: int = MIN_ROWS
) -> DataFrame:
    """Return `num_rows` (including duplicates) and a `passed` flag for every run, even if empty."""
    counts = (
        assign_runs(casts, runs).groupBy("batch_tag").agg(count("*").alias("num_rows"))
    )
    all_runs = create_runs_df(casts.sparkSession, runs).select("batch_tag")
    sizes = all_runs.join(counts, "batch_tag", "left").fillna(0, "num_rows")
    return sizes.withColumn("passed", col("num_rows") >= min_rows)


def passing_runs(runs: list[Run], sizes: DataFrame) -> list[Run]:
    """Return the runs that passed `check_sizes`. Failures log a warning and do not raise."""
    passed_tags = set(collect_tags(sizes.filter("passed")))
    if failed_tags := sorted(set(get_run_tags(runs)) - passed_tags):
        log.warning(
            "%d runs have too few rows, the first is %s",
            len(failed_tags),
            failed_tags[0],
        )
    return [run for run in runs if run.tag in passed_tags]


def land_casts(files: BatchFiles, casts: DataFrame, runs: list[Run]) -> None:
    """Write each run's casts under its tag, overwriting only that run's partition."""
    if runs:
        files.replace(assign_runs(casts, runs), get_run_tags(runs))
