"""Hourly bot job: ingest the trending feeds, then create profiles for additional authors."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from feedlake.functions.clock import parse_hour_tag
from feedlake.operators.profiling import (
    PROFILES_PER_RUN,
    RUN_DELAY,
    choose_per_run,
    split_run_batches,
)
from feedlake.operators.runs import Run, collect_tags, get_run_tags
from feedlake.plans.author_totals import (
    update_author_totals,
    get_totals_and_uncounted_casts,
)
from feedlake.plans.progress import sync_source_changes
from feedlake.plans.tables import PROFILE_CHOICES, PROFILES, TRENDING_CASTS
from feedlake.plans.trending import ingest_trending, seed_trending
from feedlake.sources.store import Store
from feedlake.sources.warehouse import Warehouse


def run_bot_job(
    warehouse: Warehouse,
    store: Store,
    tags: Iterable[str] | None = None,
    profiles_per_run: int = PROFILES_PER_RUN,
    responses: DataFrame | None = None,
) -> None:
    """Process the given runs in order, defaulting to all runs with feed responses.

    Completed runs are skipped, so a restart selects no additional authors. `responses` overrides
    the warehouse's feed responses, e.g. with those landed as files. Author totals are persisted in
    the store, so each run counts only the casts received since the previous run.
    """
    casts, bot_casts = warehouse.tables("casts", "bot_casts")
    if responses is None:
        responses = warehouse.table("feed_responses")
    seed_trending(store, warehouse.table("trending_casts"))
    sync_source_changes(store, PROFILES, warehouse.table("profiles"), "fid")
    pending_tags = store.pending(
        PROFILE_CHOICES.name, collect_tags(responses) if tags is None else tags
    )
    for runs in split_run_batches(map(Run, pending_tags), profiles_per_run):
        ingest_trending(store, responses, get_run_tags(runs))
        excluded_fids = (
            store.read(PROFILES).select("fid").union(bot_casts.select("fid"))
        )
        totals, uncounted_casts = get_totals_and_uncounted_casts(
            store, casts, as_of=runs[0].hour + RUN_DELAY
        )
        with store.transaction() as txn:
            selected_authors = choose_per_run(
                uncounted_casts, excluded_fids, runs, profiles_per_run, totals
            )
            selected_authors = txn.append(PROFILE_CHOICES, selected_authors)
            txn.append(PROFILES, _placeholder_profiles(selected_authors))
            update_author_totals(txn, casts, until=runs[-1].hour + RUN_DELAY)
            txn.finish(PROFILE_CHOICES.name, get_run_tags(runs))


def bot_job_report(store: Store) -> DataFrame:
    """Return each run's selected authors and its count of new trending casts (`num_inserted`)."""
    inserted_counts = (
        store.read(TRENDING_CASTS)
        .groupBy("batch_tag")
        .agg(count("*").alias("num_inserted"))
    )
    return (
        store.read(PROFILE_CHOICES)
        .join(inserted_counts, "batch_tag", "left")
        .fillna(0, "num_inserted")
    )


def _placeholder_profiles(selected_authors: DataFrame) -> DataFrame:
    return selected_authors.select(
        "fid",
        lit(None).cast("string").alias("username"),
        lit(None).cast("bigint").alias("follower_count"),
        (parse_hour_tag("batch_tag") + lit(RUN_DELAY)).alias("updated_at"),
    )
