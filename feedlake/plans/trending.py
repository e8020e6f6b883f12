"""Incrementally update the trending and profile tables from the providers' feeds."""

import logging
from collections.abc import Iterable
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, lit, when

from feedlake.operators import feeds
from feedlake.operators.feed_parsing import parse_responses
from feedlake.operators.joins import bloom_prefilter
from feedlake.operators.merge import get_new_rows, upsert
from feedlake.operators.runs import collect_tags, filter_by_tags
from feedlake.plans.tables import (
    FEED_DELIVERIES,
    FEED_QUARANTINE,
    FEED_SCHEMAS,
    INVALID_RESPONSES,
    MERGED_PROFILES,
    MERGED_TRENDING_CASTS,
    TRENDING_CASTS,
)
from feedlake.reports import drift
from feedlake.sources.batch_files import BatchFiles
from feedlake.sources.buckets import BucketedTable
from feedlake.sources.metrics import ObservedMetrics
from feedlake.sources.scratch import cached
from feedlake.sources.store import Store, Transaction
from feedlake.sources.warehouse import SCHEMAS

log = logging.getLogger(__name__)

TRENDING_BUCKETS = BucketedTable(TRENDING_CASTS, "hash")
PROFILE_BUCKETS = BucketedTable(MERGED_PROFILES, "fid")

_LOGGED_COUNTS = ("num_records", "num_well_formed", "num_kept")


def get_response_files(spark: SparkSession, root: str) -> BatchFiles:
    """Return the raw response files: JSON Lines by run and provider, with bodies kept verbatim."""
    return BatchFiles(
        spark, f"{root}/responses", SCHEMAS["feed_responses"], "json", ("provider",)
    )


def seed_trending(store: Store, trending_casts: DataFrame) -> None:
    """Seed the store's trending table with previously loaded rows, if it does not exist yet."""
    if not store.has(TRENDING_CASTS):
        with store.transaction() as txn:
            txn.replace(TRENDING_CASTS, trending_casts)
            TRENDING_BUCKETS.sort_in(txn)


def ingest_trending(
    store: Store, responses: DataFrame, tags: Iterable[str] | None = None
) -> None:
    """Insert new casts from the given runs, or from all runs in `responses` by default.

    Deduplication keeps the last record within a run and the first across runs, so stored rows are
    never updated. Rejected records and delivery counts are committed with the new rows. Completed
    runs are skipped.
    """
    tags = store.pending(
        TRENDING_CASTS.name, collect_tags(responses) if tags is None else tags
    )
    if not tags:
        return
    table_columns = store.read_folders(TRENDING_CASTS, []).columns
    required_columns = [
        *table_columns,
        "response_id",
        "provider",
        "status",
        "pos",
        "defect",
        "raw",
    ]
    records = parse_responses(filter_by_tags(responses, tags)).select(*required_columns)
    with cached(records) as parsed, store.transaction() as txn:
        txn.append(
            FEED_QUARANTINE, feeds.get_rejected_records(parsed).hint("rebalance")
        )
        _record_ingest_metrics(txn, feeds.delivery_counts(parsed))
        # An hourly batch is small relative to the table. Read only its buckets, without a shuffle.
        existing = bloom_prefilter(
            TRENDING_BUCKETS.holding(store, parsed.select("hash")), parsed, "hash"
        )
        TRENDING_BUCKETS.append(
            txn, get_new_rows(existing, feeds.get_first_seen_casts(parsed), "hash")
        )
        txn.finish(TRENDING_CASTS.name, tags)
    log.info("ingested %d runs, %s to %s", len(tags), tags[0], tags[-1])


def refresh_trending_counts(store: Store, responses: DataFrame) -> DataFrame:
    """Upsert casts, updating existing rows with their latest engagement counts.

    Only buckets containing those casts are rewritten. Returns the table with each row's `change`.
    """
    latest_casts = feeds.get_last_seen_casts(parse_responses(responses))
    buckets = replace(TRENDING_BUCKETS, table=MERGED_TRENDING_CASTS)
    return _merge(store, buckets, latest_casts, feeds.ENGAGEMENT_COUNTS)


def refresh_profiles(store: Store, responses: DataFrame) -> DataFrame:
    """Upsert feed authors into the profiles table; an older record never overwrites a newer one.

    Only buckets containing those authors are rewritten. Returns the table with each row's `change`.
    """
    return _merge(
        store,
        PROFILE_BUCKETS,
        feeds.get_latest_authors(parse_responses(responses)),
        update=["username", "follower_count", "updated_at"],
        only_if=col("old.updated_at") < col("new.updated_at"),
    )


def audit_schemas(store: Store, responses: DataFrame) -> DataFrame:
    """Record invalid JSON responses, then store and return all observed JSON paths and types."""
    json_values = drift.flatten_json_values(responses)
    with store.transaction() as txn:
        txn.replace(
            INVALID_RESPONSES,
            drift.find_invalid_responses(json_values).hint("rebalance"),
        )
        return txn.replace(FEED_SCHEMAS, drift.schema_drift(json_values))


def _merge(
    store: Store,
    buckets: BucketedTable,
    source: DataFrame,
    update: list[str],
    only_if: Column | None = None,
) -> DataFrame:
    commit_version = lit(store.version + 1)
    with cached(source), store.transaction() as txn:
        target = buckets.take(txn, source.select(buckets.key)).drop(
            "change", "merged_in"
        )
        merged = upsert(target, source, [buckets.key], update, only_if)
        buckets.append(txn, merged.withColumn("merged_in", commit_version))
    change_type = when(col("merged_in") == commit_version, col("change")).otherwise(
        "kept"
    )
    return store.read(buckets.table).withColumn("change", change_type).drop("merged_in")


def _record_ingest_metrics(txn: Transaction, deliveries: DataFrame) -> None:
    """Store the per-run counts and log per-provider totals computed in the same Spark job."""

    def sum_provider_counts(provider: str) -> Column:
        provider_counts = (
            when(col("provider") == provider, col(name)) for name in _LOGGED_COUNTS
        )
        return array(*(coalesce(F.sum(count), lit(0)) for count in provider_counts))

    metrics = ObservedMetrics(
        deliveries,
        **{provider: sum_provider_counts(provider) for provider in feeds.PROVIDERS},
    )
    txn.append(FEED_DELIVERIES, metrics.rows)
    for name in feeds.PROVIDERS:
        counts = metrics.figures[name]
        log.info(
            "%s sent %d records: %d well-formed, %d left after de-duplication",
            name,
            *counts,
        )
