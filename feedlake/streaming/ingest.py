"""Streaming versions of the batch jobs that ingest casts, feeds and feature files.

Duplicates can arrive arbitrarily late, so no watermark could safely expire a key. These jobs keep
no streaming state and deduplicate against the target table, reading only the affected windows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.streaming import DataStreamWriter

from feedlake.functions.clock import is_late, format_window_tag
from feedlake.operators.channels import resolve_channels
from feedlake.operators.feature_files import latest_features
from feedlake.operators.feed_parsing import repartition_responses
from feedlake.operators.joins import bloom_prefilter
from feedlake.operators.merge import get_new_rows
from feedlake.operators.runs import collect_tags
from feedlake.plans.counters import increment_counters
from feedlake.plans.publishing import publish_feature_files
from feedlake.plans.tables import SCHEDULED_ACTIONS
from feedlake.plans.trending import ingest_trending
from feedlake.sources.batch_files import BatchFiles
from feedlake.sources.scratch import cached, materialize
from feedlake.sources.store import Store, Table, Transaction
from feedlake.sources.warehouse import SCHEMAS, replace_null_markers
from feedlake.streaming.sinks import idempotent_sink, transactional_sink

COUNTED_CASTS = Table(
    "counted_casts", "hash string, batch_tag string, parent_url string", by_tag=True
)


def get_landed_cast_files(spark: SparkSession, root: str) -> BatchFiles:
    """Return the output table of `land_casts`."""
    schema = SCHEMAS["casts"] + ", batch_tag string, is_late boolean"
    return BatchFiles(spark, f"{root}/arrived_casts", schema)


def land_casts(casts: DataFrame, root: str) -> DataStreamWriter:
    """Write deduplicated casts by window tag, replacing null markers and flagging late arrivals."""
    table = get_landed_cast_files(casts.sparkSession, root)

    def write_batch(batch: DataFrame) -> None:
        existing_casts = table.read(collect_tags(batch))
        table.append(
            get_new_rows(existing_casts, batch.dropDuplicates(["hash"]), "hash")
        )

    metadata_cols = {"batch_tag": format_window_tag("ts"), "is_late": is_late()}
    return idempotent_sink(
        replace_null_markers(casts, "casts").withColumns(metadata_cols),
        root,
        "land_casts",
        write_batch,
    )


def ingest_feeds(responses: DataFrame, store: Store) -> DataStreamWriter:
    """Run the trending ingest on each micro-batch. Runs must arrive complete and in tag order."""

    def write_batch(batch: DataFrame) -> None:
        ingest_trending(store, repartition_responses(batch), collect_tags(batch))

    return idempotent_sink(responses, store.root, "ingest_feeds", write_batch)


def publish_features(files: DataFrame, store: Store) -> DataStreamWriter:
    """Publish the feature file at each `path`.

    Runs must arrive complete. An invalid run does not fail the stream.
    """

    def write_batch(batch: DataFrame) -> None:
        publish_feature_files(
            store, [path for (path,) in batch.select("path").collect()]
        )

    return idempotent_sink(files, store.root, "publish_features", write_batch)


def count_casts(
    casts: DataFrame, channels: DataFrame, feature_rows: DataFrame, store: Store
) -> DataStreamWriter:
    """Increment the store's scheduled action counters for each cast not already counted."""
    categories = materialize(
        latest_features(feature_rows, "category").dropna(), "categories"
    )

    def process_batch(batch: DataFrame, store: Store, changes: Transaction) -> None:
        counted_casts = store.read(COUNTED_CASTS, collect_tags(batch))
        new_casts = get_new_rows(counted_casts, batch.dropDuplicates(["hash"]), "hash")
        new_casts = changes.append(COUNTED_CASTS, new_casts)
        num_casts = count("*").alias("num_casts")
        url_counts = new_casts.groupBy("parent_url").agg(num_casts)
        categorised_casts = new_casts.join(
            bloom_prefilter(categories, new_casts, "hash"), "hash"
        )
        with (
            cached(
                resolve_channels(url_counts, channels, "parent_url")
            ) as channel_counts,
            cached(
                categorised_casts.groupBy("category").agg(num_casts)
            ) as category_counts,
        ):
            actions = increment_counters(
                store.read(SCHEDULED_ACTIONS), channel_counts, "channel"
            )
            changes.replace(
                SCHEDULED_ACTIONS,
                increment_counters(actions, category_counts, "category"),
            )

    tag = format_window_tag("ts").alias("batch_tag")
    tagged_casts = replace_null_markers(casts, "casts").select(
        "hash", tag, "parent_url"
    )
    return transactional_sink(tagged_casts, store, "count_casts", process_batch)
