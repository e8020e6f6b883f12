"""Entry points for the trending feeds: the hourly job, its individual steps, and feed reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from feedlake.operators import feeds
from feedlake.operators.feed_parsing import classify_bodies, parse_responses
from feedlake.operators.profiling import select_most_active
from feedlake.plans import tables, trending
from feedlake.plans.author_totals import (
    update_author_totals,
    get_totals_and_uncounted_casts,
)
from feedlake.plans.bot_job import bot_job_report, run_bot_job
from feedlake.reports import feeds as feed_reports
from feedlake.reports.trending import measure_count_staleness, country_channel_cube
from feedlake.sources.raw_responses import RawResponses
from feedlake.sources.scratch import scratch_folder
from feedlake.sources.store import Store
from feedlake.sources.warehouse import Warehouse


def trending_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest every hourly feed run and return the inserted casts with their batch tags."""
    warehouse = Warehouse(spark, folder)
    store = Store.scratch(spark)
    trending.seed_trending(store, warehouse.table("trending_casts"))
    trending.ingest_trending(store, warehouse.table("feed_responses"))
    return store.read(tables.TRENDING_CASTS).filter(col("batch_tag").isNotNull())


def bot_hourly_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the bot's full hourly job and return the authors each run selected for profiling."""
    store = Store.scratch(spark)
    run_bot_job(Warehouse(spark, folder), store)
    return bot_job_report(store)


def new_profile_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five most active authors by stored totals, excluding bots and profiled authors."""
    casts, profiles, bot_casts = Warehouse(spark, folder).tables(
        "casts", "profiles", "bot_casts"
    )
    store = Store.scratch(spark)
    with store.transaction() as txn:
        update_author_totals(txn, casts)
    totals, uncounted_casts = get_totals_and_uncounted_casts(store, casts)
    return select_most_active(
        uncounted_casts,
        profiles.select("fid").union(bot_casts.select("fid")),
        earlier=totals,
    )


def trending_counts_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert new casts and latest counts into the trending table and return it with change types."""
    warehouse = Warehouse(spark, folder)
    store = Store.scratch(spark)
    trending.seed_trending(store, warehouse.table("trending_casts"))
    merged = trending.refresh_trending_counts(store, warehouse.table("feed_responses"))
    output_columns = [
        "hash",
        "change",
        "ts",
        "fid",
        "username",
        *feeds.ENGAGEMENT_COUNTS,
    ]
    return merged.dropna(subset="hash").select(output_columns)


def profiles_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert feed authors into the profiles table and return it with change types."""
    warehouse = Warehouse(spark, folder)
    store = Store.scratch(spark)
    store.seed(tables.PROFILES, warehouse.table("profiles"))
    return trending.refresh_profiles(store, warehouse.table("feed_responses"))


def feed_landing_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Land the raw responses as files, read them back, and classify each response body."""
    files = trending.get_response_files(spark, scratch_folder(spark, "landing"))
    files.replace(Warehouse(spark, folder).table("feed_responses"))
    return classify_bodies(files.read()).select(
        *("response_id", "provider", "batch_tag", "fetched_at"),
        length("body").cast("bigint").alias("body_length"),
        "status",
        when(col("status") == "ok", size("records")).otherwise(0).alias("num_records"),
    )


def feed_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Write one file per response, read them back, and list JSON paths and types per provider."""
    store = Store.scratch(spark)
    files = RawResponses(spark, f"{store.root}/raw_responses")
    files.write(Warehouse(spark, folder).table("feed_responses"))
    return trending.audit_schemas(store, files.read())


def feed_flatten(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten each well-formed feed record into 19 typed fields plus its lineage columns."""
    lineage_columns = ("response_id", "pos", "provider", "batch_tag")
    return feeds.filter_well_formed(_load_parsed_responses(spark, folder)).select(
        *lineage_columns, *feeds.FLAT_COLUMNS
    )


def feed_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine invalid bodies and records, and return their lineage and rejection reasons."""
    store = Store.scratch(spark)
    store.seed(
        tables.FEED_QUARANTINE,
        feeds.get_rejected_records(_load_parsed_responses(spark, folder)),
    )
    return store.read(tables.FEED_QUARANTINE).drop("raw")


def feed_run_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Merge and deduplicate each run's three feeds, keeping the last record for each cast."""
    columns = ["provider", "response_id", "pos", "fid", *feeds.ENGAGEMENT_COUNTS]
    return feeds.merge_providers(_load_parsed_responses(spark, folder), columns)


def feed_run_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the counts of delivered and retained records per provider and run."""
    return feeds.delivery_counts(_load_parsed_responses(spark, folder))


def trending_top_k(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten casts by engagement per provider and run."""
    return feed_reports.top_casts(_load_parsed_responses(spark, folder))


def author_identity_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return a versioned history of each author's username and country."""
    return feed_reports.identity_history(_load_parsed_responses(spark, folder))


def trending_lifespan(spark: SparkSession, folder: str) -> DataFrame:
    """Return each cast's trending period, duration and provider count."""
    return feed_reports.trending_lifespans(_load_parsed_responses(spark, folder))


def trending_provider_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Return the pairwise overlap between providers for each run."""
    return feed_reports.provider_overlap(_load_parsed_responses(spark, folder))


def trending_link_hosts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the web hosts that trending casts link to."""
    return feed_reports.link_hosts(_load_parsed_responses(spark, folder))


def trending_quoted_authors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the authors quoted by trending casts, with quote counts."""
    return feed_reports.quoted_authors(_load_parsed_responses(spark, folder))


def trending_count_staleness(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how far each trending cast's stored engagement counts lag behind its current ones."""
    return measure_count_staleness(
        *Warehouse(spark, folder).tables("trending_casts", "casts", "reactions")
    )


def trending_country_channel_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the stored trending casts by country and channel, with subtotals."""
    return country_channel_cube(
        *Warehouse(spark, folder).tables("trending_casts", "channels")
    )


def _load_parsed_responses(spark: SparkSession, folder: str) -> DataFrame:
    return parse_responses(Warehouse(spark, folder).table("feed_responses"))
