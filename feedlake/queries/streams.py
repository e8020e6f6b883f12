"""Streaming queries that replay warehouse history in batches, restarting the job between them."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from feedlake.operators.feeds import ENGAGEMENT_COUNTS
from feedlake.plans.publishing import publishing_report
from feedlake.plans.tables import SCHEDULED_ACTIONS, TRENDING_CASTS
from feedlake.sources.store import Store
from feedlake.sources.warehouse import Warehouse
from feedlake.streaming.categories import category_window_counts
from feedlake.streaming.engagement import engagement_counts
from feedlake.streaming.ingest import get_landed_cast_files
from feedlake.streaming.jobs import StreamJobs
from feedlake.streaming.replay import Replay
from feedlake.streaming.windows import channel_window_counts, read_hot_casts


def stream_casts_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest deduplicated casts by window, flag late arrivals and return the landing table."""
    store = _replay(spark, folder, StreamJobs.casts_landing)
    return get_landed_cast_files(spark, store.root).read()


def stream_channel_window_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count incoming casts per channel URL and window, allowing 45 minutes of lateness."""
    store = _replay(spark, folder, StreamJobs.channel_window_counts)
    return channel_window_counts(spark, store.root)


def stream_sliding_hot_casts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten casts by reactions per one-hour window, sliding every 15 minutes."""
    store = _replay(spark, folder, StreamJobs.sliding_hot_casts)
    return read_hot_casts(spark, store.root)


def stream_trending_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest feed responses as they arrive and return the trending table."""
    store = _replay(spark, folder, StreamJobs.trending_ingest)
    trending = store.read(TRENDING_CASTS).dropna(subset="hash")
    return trending.select(
        "hash", "batch_tag", "ts", "fid", "username", *ENGAGEMENT_COUNTS
    )


def stream_features_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Validate and publish the worker's CSV files as they arrive and return one row per file."""
    store = _replay(spark, folder, StreamJobs.features_publish)
    return publishing_report(store)


def stream_running_counters(spark: SparkSession, folder: str) -> DataFrame:
    """Update scheduled action counters as casts arrive and return the actions."""
    store = _replay(spark, folder, StreamJobs.running_counters)
    return store.read(SCHEDULED_ACTIONS)


def stream_cast_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Categorise casts as they and their embeddings arrive and return counts per window."""
    store = _replay(spark, folder, StreamJobs.cast_categories)
    return category_window_counts(store)


def stream_cast_engagement(spark: SparkSession, folder: str) -> DataFrame:
    """Join the reaction and cast streams and return counts for each cast's first 72 hours."""
    store = _replay(spark, folder, StreamJobs.cast_engagement)
    return engagement_counts(store)


def _replay(
    spark: SparkSession, folder: str, job: Callable[[StreamJobs], DataStreamWriter]
) -> Store:
    """Replay the full warehouse history through a streaming job and return its output store."""
    warehouse = Warehouse(spark, folder)
    store = Store.scratch(spark)
    replay = Replay(warehouse)
    replay.play(job(StreamJobs(warehouse, replay.stream, store)))
    return store
