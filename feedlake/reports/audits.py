"""Data quality audits for casts dropped or duplicated by the scheduled jobs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    bool_or,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    lit,
    lower,
    rtrim,
)

from feedlake.functions.clock import (
    HOUR,
    WINDOW_HOURS,
    floor_to_hour,
    is_late,
    format_hour_tag,
    floor_to_window,
)
from feedlake.operators.feature_files import coerce_rows
from feedlake.operators.joins import join_dimension
from feedlake.operators.ranking import deduplicate
from feedlake.operators.runs import Run, assign_runs, create_runs_df


def audit_late_casts(casts: DataFrame) -> DataFrame:
    """Count casts per window that arrived too late for its run or before their event time."""
    delay = col("received_at") - col("ts")
    unique_casts = deduplicate(casts, "hash", "ts", "received_at")
    per_window = unique_casts.groupBy(floor_to_window("ts").alias("batch_tag")).agg(
        count("*").alias("num_casts"),
        count_if(is_late()).alias("num_late"),
        (count_if(is_late()) / count("*")).alias("late_share"),
        count_if(col("received_at") < col("ts")).alias("num_early"),
        F.max(delay).cast("decimal(18,6)").cast("double").alias("max_delay_seconds"),
    )
    return per_window.withColumn("batch_tag", format_hour_tag("batch_tag"))


def audit_run_coverage(casts: DataFrame, job_runs: DataFrame) -> DataFrame:
    """Count missed casts and duplicate reads from retries or overlapping runs, per hour."""
    run_start = floor_to_hour("logical_date")
    covered_hour = explode(
        array(*(run_start + lit(n * HOUR) for n in range(WINDOW_HOURS)))
    )
    attempts = (
        job_runs.withColumn("hour_start", covered_hour)
        .groupBy("hour_start")
        .agg(
            count_distinct(run_start).alias("num_runs"),
            count("*").alias("num_attempts"),
            collect_list("started_at").alias("starts"),
        )
    )
    arrivals = deduplicate(
        casts, "hash", floor_to_hour("ts").alias("hour_start"), "received_at"
    )
    read_count = array_size(
        F.filter("starts", lambda start: col("received_at") < start)
    )
    coverage = join_dimension(arrivals, attempts, "hour_start", "left").withColumn(
        "times_seen", read_count
    )
    return (
        coverage.fillna(0)
        .groupBy("hour_start")
        .agg(
            count("*").alias("num_casts"),
            F.max("num_runs").alias("num_runs"),
            F.max("num_attempts").alias("num_attempts"),
            count_if(col("times_seen") == 0).alias("num_unseen"),
            F.sum(greatest(col("times_seen") - 1, lit(0))).alias("num_surplus"),
        )
    )


def reconcile_features(
    casts: DataFrame, feature_rows: DataFrame, runs: list[Run]
) -> DataFrame:
    """Reconcile each run's feature file against the casts in its two-hour window."""
    expected = assign_runs(casts, runs).select(
        "batch_tag", "hash", lit(False).alias("in_file")
    )
    typed_features = coerce_rows(feature_rows)
    actual = typed_features.select(
        "batch_tag", "hash", lit(True).alias("in_file"), "category"
    )
    combined = expected.unionByName(actual, allowMissingColumns=True)
    per_cast = combined.groupBy("batch_tag", "hash").agg(
        bool_or(~col("in_file")).alias("expected"),
        count_if("in_file").alias("times_listed"),
        (F.min("category") < F.max("category")).alias("conflicting"),
    )
    is_expected = col("expected")
    is_in_file = col("times_listed") > 0
    per_run = per_cast.groupBy("batch_tag").agg(
        count_if(is_expected).alias("num_expected"),
        count_if(is_in_file).alias("num_listed"),
        count_if(is_expected & ~is_in_file).alias("num_missing"),
        count_if(is_in_file & ~is_expected).alias("num_stray"),
        count_if(col("times_listed") > 1).alias("num_repeated"),
        count_if("conflicting").alias("num_conflicting"),
    )
    all_runs = create_runs_df(casts.sparkSession, runs).select("batch_tag")
    return all_runs.join(per_run, "batch_tag", "left").fillna(0)


def find_unresolved_urls(casts: DataFrame, channels: DataFrame) -> DataFrame:
    """Return URLs with no exact channel match, with their volume and a likely channel."""
    cast_urls = casts.selectExpr("hash", "fid", "ts", "parent_url AS url").dropna(
        subset="url"
    )
    unmatched = join_dimension(cast_urls, channels.select("url"), "url", "left_anti")
    url_stats = (
        unmatched.distinct()
        .groupBy("url")
        .agg(
            count("*").alias("num_casts"),
            count_distinct("fid").alias("num_authors"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )
    channel_lookup = channels.groupBy(_normalize_url().alias("loose")).agg(
        F.min("id").alias("likely_channel")
    )
    return url_stats.join(
        channel_lookup, _normalize_url() == col("loose"), "left"
    ).drop("loose")


def _normalize_url() -> Column:
    return rtrim(lower("url"), lit("/ "))
