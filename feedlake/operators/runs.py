"""Scheduled job runs and the assignment of rows to their time windows.

The number of runs grows with the date range, not the data volume, so runs are held on the driver.
Every operator accepts multiple runs, so a backfill takes a single pass over the data.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from feedlake.functions.clock import (
    HOUR,
    TAG_FORMAT,
    WINDOW_HOURS,
    floor_to_hour,
    timestamp_literal,
    format_hour_tag,
)
from feedlake.operators.bounds import collect_at_most

# More than twenty years of hourly runs.
MAX_RUNS = 200_000


@dataclass(frozen=True)
class Run:
    """A job run, tagged with the hour of its logical date; `started_at` is its processing time."""

    tag: str
    started_at: datetime | None = None

    @classmethod
    def at(cls, logical_date: datetime, started_at: datetime | None = None) -> "Run":
        return cls(logical_date.strftime(TAG_FORMAT), started_at)

    @property
    def hour(self) -> datetime:
        return datetime.strptime(self.tag, TAG_FORMAT)


def get_scheduled_runs(job_runs: DataFrame, first_start: bool = False) -> list[Run]:
    """Return the scheduler log's distinct runs, sorted, with their latest or first start time."""
    start_time = F.min("started_at") if first_start else F.max("started_at")
    start_times = job_runs.groupBy(format_hour_tag("logical_date")).agg(start_time)
    return [Run(*row) for row in sorted(collect_at_most(start_times, MAX_RUNS, "runs"))]


def get_runs_from_rows(df: DataFrame, scheduled_runs: Iterable[Run]) -> list[Run]:
    """Return one run per `batch_tag` in `df`, with its start time if it is in `scheduled_runs`."""
    runs_by_tag = {run.tag: run for run in scheduled_runs}
    return [runs_by_tag.get(tag, Run(tag)) for tag in collect_tags(df)]


def collect_tags(df: DataFrame) -> list[str]:
    """Collect the distinct `batch_tag` values in sorted order."""
    tag_rows = collect_at_most(df.select("batch_tag").distinct(), MAX_RUNS, "runs")
    return sorted(row.batch_tag for row in tag_rows)


def get_run_tags(runs: Iterable[Run]) -> list[str]:
    return [run.tag for run in runs]


def filter_by_tags(df: DataFrame, tags: Iterable[str]) -> DataFrame:
    """Return the rows whose `batch_tag` is in `tags`."""
    return df.filter(col("batch_tag").isin(list(tags)))


def create_runs_df(spark: SparkSession, runs: Iterable[Run]) -> DataFrame:
    """Create a DataFrame of `batch_tag` and `started_at` with one row per run."""
    return _create_calendar_df(
        spark, "started_at", {run.tag: run.started_at for run in runs}.items()
    )


def covered_hours(runs: Iterable[Run], lag: timedelta = timedelta(0)) -> set[datetime]:
    """Return the start of every hour covered by any of the runs; see `assign_runs`."""
    return {run.hour - lag + n * HOUR for run in runs for n in range(WINDOW_HOURS)}


def assign_runs(
    df: DataFrame, runs: Iterable[Run], lag: timedelta = timedelta(0)
) -> DataFrame:
    """Join each row to the `batch_tag` of every run whose two-hour window contains its `ts`.

    A run at hour H covers [H - lag, H - lag + 2h). Windows may overlap; unmatched rows are dropped.
    To read only the relevant days, pass `covered_hours` to `Warehouse.days_of`.
    """
    run_hours = {(run.tag, hour) for run in runs for hour in covered_hours([run], lag)}
    if run_hours:
        # The join implies these bounds, but only an explicit filter is pushed down to the scan.
        hours = [hour for _, hour in run_hours]
        ts = col("ts")
        df = df.filter(
            (ts >= timestamp_literal(min(hours)))
            & (ts < timestamp_literal(max(hours) + HOUR))
        )
    calendar = _create_calendar_df(df.sparkSession, "_hour", run_hours)
    return df.join(broadcast(calendar), floor_to_hour("ts") == col("_hour")).drop(
        "_hour"
    )


def _create_calendar_df(
    spark: SparkSession,
    timestamp_col: str,
    entries: Iterable[tuple[str, datetime | None]],
) -> DataFrame:
    rows = [
        {"batch_tag": tag, timestamp_col: timestamp}
        for tag, timestamp in sorted(entries)
    ]
    if len(rows) > MAX_RUNS * WINDOW_HOURS:
        raise ValueError(f"more than {MAX_RUNS:,} runs; process them in several ranges")
    schema = pa.schema({"batch_tag": pa.string(), timestamp_col: pa.timestamp("us")})
    table = pa.Table.from_pylist(rows, schema)
    return spark.createDataFrame(
        table, f"batch_tag string, {timestamp_col} timestamp_ntz"
    )
