"""Update the bot's live tables, which its application also writes to between runs."""

from feedlake.operators.engagement import MEASUREMENT_LAG
from feedlake.operators.feature_files import coerce_rows
from feedlake.operators.runs import Run, covered_hours
from feedlake.plans.bot_engagement import refresh_bot_engagement
from feedlake.plans.counters import apply_category_counts, apply_channel_counts
from feedlake.sources.store import Store
from feedlake.sources.warehouse import Warehouse


def update_live_tables(warehouse: Warehouse, root: str, runs: list[Run]) -> Store:
    """Increment action counters and overwrite bot engagement metrics in the latest store state.

    The store at `root` is reopened to pick up inserts, updates, resets and deletes by other writers.
    Completed runs are skipped, so a rerun never reverts those changes. Categories come from the
    worker's feature rows. Returns the updated store.
    """
    store = Store(warehouse.spark, root)
    casts, reactions, channels = warehouse.tables("casts", "reactions", "channels")
    apply_channel_counts(
        store, warehouse.days_of("casts", covered_hours(runs)), channels, runs
    )
    apply_category_counts(store, coerce_rows(warehouse.table("feature_rows")), runs)
    lagged_casts = warehouse.days_of("casts", covered_hours(runs, MEASUREMENT_LAG))
    refresh_bot_engagement(store, casts, reactions, runs, lagged_casts)
    return store
