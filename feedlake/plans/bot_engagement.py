"""Refresh the engagement metrics of the bot's casts once they are three days old."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from feedlake.operators.engagement import get_due_casts, engagement_at_run
from feedlake.operators.merge import overwrite
from feedlake.operators.ranking import first_per_key
from feedlake.operators.runs import Run, get_run_tags
from feedlake.plans.event_index import lookup_events
from feedlake.plans.progress import pending_runs
from feedlake.plans.tables import BOT_CASTS, BOT_ENGAGEMENT
from feedlake.sources.scratch import cached
from feedlake.sources.store import Store


def refresh_bot_engagement(
    store: Store,
    casts: DataFrame,
    reactions: DataFrame,
    runs: list[Run],
    candidate_casts: DataFrame | None = None,
) -> None:
    """Compute engagement for the bot casts due at each run, log it and update the bot's table.

    When runs overlap, the latest takes precedence even if it was applied first. Runs with no due
    casts succeed and leave the table unchanged. The store's event index is used for the range it
    covers. `candidate_casts` is an optional subset of `casts`, such as the relevant days, and must
    include every cast in the measured hours.
    """
    if not (runs := pending_runs(store, BOT_ENGAGEMENT.name, runs)):
        return
    bot_casts = store.read(BOT_CASTS)
    due_casts = get_due_casts(
        casts if candidate_casts is None else candidate_casts, bot_casts, runs
    )
    with cached(due_casts), store.transaction() as txn:
        if not due_casts.isEmpty():
            engagement = engagement_at_run(
                due_casts, lookup_events(store, casts, reactions, due_casts), runs
            )
            engagement = txn.append(BOT_ENGAGEMENT, engagement)
            later_engagement = store.read(BOT_ENGAGEMENT).filter(
                col("batch_tag") > runs[0].tag
            )
            latest = first_per_key(
                engagement.union(later_engagement), ["hash"], [desc("batch_tag")]
            )
            metrics = latest.drop("batch_tag").withColumnRenamed("hash", "cast_hash")
            txn.replace(BOT_CASTS, overwrite(bot_casts, metrics, "cast_hash"))
        txn.finish(BOT_ENGAGEMENT.name, get_run_tags(runs))
