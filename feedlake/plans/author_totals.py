"""Per-author cast counts, maintained incrementally to avoid recounting history on each run.

A run appends new totals for authors with new casts and leaves the other rows in place. Counts
never decrease, so an author's row with the highest count is the current one.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from feedlake.operators.joins import join_dimension
from feedlake.operators.profiling import (
    Totals,
    merge_activity,
    author_activity,
    latest_activity,
)
from feedlake.plans.arrivals import (
    advance_watermark,
    get_watermark,
    rows_after_watermark,
)
from feedlake.plans.tables import AUTHOR_TOTALS
from feedlake.sources.scratch import cached
from feedlake.sources.store import WriteLayout, Store, Transaction
from feedlake.sources.tiers import take_rows_to_compact


def update_author_totals(
    txn: Transaction, casts: DataFrame, until: datetime = datetime.max
) -> None:
    """Update the totals with casts from before `until` that have arrived since the last update."""
    deltas = author_activity(advance_watermark(txn, AUTHOR_TOTALS.name, casts, until))
    if not txn.has(AUTHOR_TOTALS):
        txn.append(AUTHOR_TOTALS, deltas)
        return
    # Each folder has one row per author. A unique tag keeps it separate even if erasure rewrites it.
    layout = WriteLayout(lit(txn.mark(AUTHOR_TOTALS.name)))
    with cached(deltas):
        existing_totals = join_dimension(
            txn.read(AUTHOR_TOTALS), deltas.select("fid"), "fid", "left_semi"
        )
        updated_totals = merge_activity(latest_activity(existing_totals), deltas)
        merged = latest_activity(
            updated_totals.unionByName(take_rows_to_compact(txn, AUTHOR_TOTALS))
        )
        txn.append(AUTHOR_TOTALS, merged, layout)


def get_totals_and_uncounted_casts(
    store: Store, casts: DataFrame, as_of: datetime = datetime.max
) -> tuple[Totals | None, DataFrame]:
    """Return the stored totals and the casts not yet included in them.

    A backfilled run must not see a later run's totals, so if the watermark is past `as_of`, this
    returns None and all casts.
    """
    watermark = get_watermark(store, AUTHOR_TOTALS.name)
    if watermark is None or watermark > as_of:
        return None, casts
    totals = Totals(
        store.read(AUTHOR_TOTALS), versions=len(store.folders(AUTHOR_TOTALS))
    )
    return totals, rows_after_watermark(store, AUTHOR_TOTALS.name, casts)
