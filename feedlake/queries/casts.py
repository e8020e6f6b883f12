"""Entry points for the full two-hourly job and its individual extract and publish steps."""

import uuid
from datetime import date, datetime

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    length,
    lit,
    to_date,
)

from feedlake.functions.clock import (
    WINDOW,
    floor_to_hour,
    parse_hour_tag,
    format_window_tag,
)
from feedlake.functions.text import code_points
from feedlake.functions.vectors import EMBEDDING_DIM
from feedlake.operators.feature_files import (
    category_activity,
    check_rows,
    coerce_rows,
    validate_files,
)
from feedlake.operators.runs import (
    assign_runs,
    covered_hours,
    get_scheduled_runs,
    collect_tags,
    filter_by_tags,
)
from feedlake.operators.tensor_stages import TensorModel, embedding_stage
from feedlake.operators.text_stages import Stage
from feedlake.plans import compaction, landing, tables
from feedlake.plans.casts_job import CastsJob
from feedlake.plans.counters import apply_counts
from feedlake.plans.publishing import publish_feature_files, worker_files
from feedlake.sources.catalog import append_runs
from feedlake.sources.saved_queries import fetch_saved_query
from feedlake.sources.scratch import materialize, scratch_folder
from feedlake.sources.store import Store
from feedlake.sources.warehouse import Warehouse

_FEATURE_OUTPUT_SCHEMA = """batch_tag string, hash string, published boolean, embedding array<float>,
    category bigint, topic bigint, top_score string"""


def casts_window_run(
    spark: SparkSession,
    folder: str,
    logical_date: datetime = datetime(2025, 2, 1, 18, 45),
) -> DataFrame:
    """Run the full job for one logical date and return each action's counter before and after."""
    job = CastsJob(Warehouse(spark, folder), Store.scratch(spark))
    passed = job.run(logical_date)
    counts_before = job.warehouse.table("scheduled_actions").select(
        "id", lit(passed).alias("passed"), col("count_casts").alias("count_before")
    )
    counts_after = job.store.read(tables.SCHEDULED_ACTIONS).selectExpr(
        "id", "count_casts AS count_after"
    )
    return counts_before.join(counts_after, "id")


def casts_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the full job over all historical windows and return a per-window report."""
    job = CastsJob(Warehouse(spark, folder), Store.scratch(spark))
    job.backfill()
    return job.report()


def landed_casts_enrichment(
    spark: SparkSession,
    folder: str,
    embedder: Stage | None = None,
    table: str | None = None,
) -> DataFrame:
    """Enrich the casts available at each scheduled run's start and publish them to `table`.

    A new feature table is created by default. Returns every cast in each run's two-hour window,
    with its features if it arrived in time to be published. The default `embedder` is an example
    of plugging in a model; it uses signed feature hashing of characters.
    """
    warehouse = Warehouse(spark, folder)
    table = table or _new_table_name()
    embedder = embedder or embedding_stage(_load_character_model)
    job = CastsJob(
        warehouse, Store.scratch(spark), embedder=embedder, feature_table=table
    )
    runs = get_scheduled_runs(warehouse.table("job_runs"), first_start=True)
    features = spark.createDataFrame([], _FEATURE_OUTPUT_SCHEMA)
    if landed_runs := job.land(runs, as_of_start=True):
        job.publish(landed_runs)
        apply_counts(job.store, landed_runs, category=job.by_category)
        features = (
            spark.table(table)
            .withColumn("published", lit(True))
            .select(features.columns)
        )
    expected_casts = (
        assign_runs(warehouse.table("casts"), runs)
        .select("batch_tag", "hash", "fid")
        .distinct()
    )
    return expected_casts.join(features, ["batch_tag", "hash"], "left").fillna(
        False, "published"
    )


def saved_query_extract(
    spark: SparkSession,
    folder: str,
    ts_from: str = "2025-01-29 16:00:00",
    ts_to: str = "2025-01-29 18:00:00",
    fid: int | None = None,
) -> DataFrame:
    """Fetch the casts in a time range through a saved query, optionally filtered by author."""
    parameters = {"ts_from": ts_from, "ts_to": ts_to, "fid": fid}
    return fetch_saved_query(Warehouse(spark, folder), "casts_in_window", parameters)


def casts_window_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Land scheduled runs that pass the size check and return source and landed row counts."""
    warehouse = Warehouse(spark, folder)
    runs = get_scheduled_runs(warehouse.table("job_runs"))
    casts = warehouse.days_of("casts", covered_hours(runs))
    sizes = materialize(landing.check_sizes(casts, runs), "sizes")
    files = landing.cast_files(spark, scratch_folder(spark, "landing"))
    landing.land_casts(files, casts, landing.passing_runs(runs, sizes))
    landed_counts = (
        files.read()
        .groupBy("batch_tag")
        .agg(
            count("*").alias("rows_landed"),
            count("parent_hash").alias("replies_landed"),
        )
    )
    window_start = parse_hour_tag("batch_tag")
    bounds = window_start.alias("ts_from"), (window_start + lit(WINDOW)).alias("ts_to")
    sizes_with_bounds = sizes.select("batch_tag", *bounds, "num_rows", "passed")
    return sizes_with_bounds.join(landed_counts, "batch_tag", "left").fillna(0)


def casts_csv_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all casts as CSV partitioned by window, then read them back."""
    files = landing.cast_files(spark, scratch_folder(spark, "landing"))
    files.replace(
        Warehouse(spark, folder)
        .table("casts")
        .withColumn("batch_tag", format_window_tag("ts"))
    )
    return landing.read_landed_casts(files)


def feature_file_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the worker's feature files and return each file's status and error counts."""
    return validate_files(check_rows(Warehouse(spark, folder).table("feature_rows")))


def features_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Write the worker's records as CSV, publish the valid files, and return the feature table."""
    feature_rows = Warehouse(spark, folder).table("feature_rows")
    store = Store.scratch(spark)
    files = worker_files(spark, store.root)
    files.replace(feature_rows)
    publish_feature_files(store, files.paths())
    # CSV does not distinguish null from an empty string. `hash` is never null, so restore "".
    return store.read(tables.PUBLISHED_FEATURES).fillna("", "hash")


def table_append_sink(
    spark: SparkSession, folder: str, table: str | None = None
) -> DataFrame:
    """Append the valid feature files to a catalog `table` (new by default), exactly once per run.

    The runs are appended in two loads that overlap by a third. Returns the table's cast counts per
    run and category, including the null category.
    """
    feature_rows = Warehouse(spark, folder).table("feature_rows")
    table = table or _new_table_name()
    valid_tags = collect_tags(validate_files(check_rows(feature_rows)).filter("valid"))
    one_third = len(valid_tags) // 3
    location = scratch_folder(spark, "table")
    for load_tags in (valid_tags[: 2 * one_third], valid_tags[one_third:]):
        append_runs(
            coerce_rows(filter_by_tags(feature_rows, load_tags)), table, location
        )
    return category_activity(spark.table(table))


def casts_table_compaction(
    spark: SparkSession,
    folder: str,
    cutoff: date = date(2025, 2, 2),
    target_bytes: int = compaction.TARGET_BYTES,
) -> DataFrame:
    """Append casts in hourly loads, compact the days before `cutoff`, and return daily stats."""
    store = Store.scratch(spark)
    compaction.append_hourly_loads(store, Warehouse(spark, folder).raw("casts"))
    usage_before = compaction.usage_by_day(store)
    compaction.compact_days(store, cutoff, target_bytes)
    file_stats = [
        (date.fromisoformat(day), usage_before[day].num_files, *usage_after)
        for day, usage_after in compaction.usage_by_day(store).items()
    ]
    cast_stats = (
        store.read(tables.DAILY_CASTS)
        .groupBy(to_date("ts").alias("day"), "hash")
        .agg(
            count("*").alias("copies"),
            F.min(floor_to_hour("received_at")).alias("load"),
            F.sum(coalesce(length("text"), lit(0))).alias("length"),
        )
    )
    daily_stats = cast_stats.groupBy(
        "day", (col("day") < cutoff.isoformat()).alias("compacted")
    ).agg(
        F.sum("copies").alias("num_rows"),
        count("*").alias("num_casts"),
        count_distinct("load").alias("num_loads"),
        F.sum("length").alias("text_length"),
    )
    file_stats_schema = (
        "day date, files_before bigint, files_after bigint, bytes_after bigint"
    )
    return daily_stats.join(spark.createDataFrame(file_stats, file_stats_schema), "day")


def _new_table_name() -> str:
    return f"casts_features_{uuid.uuid4().hex}"


def _load_character_model() -> TensorModel:
    def embed(texts: np.ndarray) -> np.ndarray:
        (char_codes, row_ids), num_bins = code_points(texts), 2 * EMBEDDING_DIM
        counts = np.bincount(
            row_ids * num_bins + char_codes % num_bins, minlength=len(texts) * num_bins
        )
        return np.subtract(*np.hsplit(counts.reshape(-1, num_bins), 2))

    return embed
