"""Select the active authors that the bot should profile next."""

import heapq
from collections.abc import Iterable, Iterator
from datetime import timedelta
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, desc, greatest, lit

from feedlake.functions.clock import HOUR, hours_since_epoch, timestamp_literal
from feedlake.operators.joins import join_dimension, bloom_prefilter
from feedlake.operators.ranking import MAX_PARTIAL_K, deduplicate, top_k
from feedlake.operators.runs import Run

PROFILES_PER_RUN = 5
# The hourly job runs this long after its logical hour.
RUN_DELAY = timedelta(minutes=30)
_MAX_SPAN = timedelta(days=7)


class Totals(NamedTuple):
    """Stored `author_activity`, where `rows` holds up to `versions` snapshots per author."""

    rows: DataFrame
    versions: int = 1


def author_activity(casts: DataFrame) -> DataFrame:
    """Return the distinct cast count (`num_casts`) and latest cast time (`last_ts`) per `fid`."""
    return (
        deduplicate(casts, "hash", "fid", "ts")
        .groupBy("fid")
        .agg(F.count("*").alias("num_casts"), F.max("ts").alias("last_ts"))
    )


def merge_activity(left: DataFrame, right: DataFrame) -> DataFrame:
    """Merge the `author_activity` aggregates of two disjoint sets of casts."""
    return (
        left.unionByName(right)
        .groupBy("fid")
        .agg(F.sum("num_casts").alias("num_casts"), F.max("last_ts").alias("last_ts"))
    )


def latest_activity(snapshots: DataFrame) -> DataFrame:
    """Return each author's latest `author_activity`: the maximum, as totals never decrease."""
    return snapshots.groupBy("fid").agg(
        F.max("num_casts").alias("num_casts"), F.max("last_ts").alias("last_ts")
    )


def select_most_active(
    casts: DataFrame,
    excluded: DataFrame,
    n: int = PROFILES_PER_RUN,
    earlier: Totals | None = None,
) -> DataFrame:
    """Return the top `n` non-excluded authors by cast count, breaking ties by lowest `fid`.

    `earlier` holds precomputed totals for casts that are not in `casts`.
    """
    activity = author_activity(casts)
    if earlier is not None:
        activity = merge_activity(
            activity, _prune_earlier_totals(earlier, casts, excluded, n)
        )
    ranked = top_k(
        _top_eligible_authors(activity, excluded, n), [], [desc("num_casts"), "fid"], n
    )
    return ranked.select("fid", "rank", "num_casts", "last_ts")


def split_run_batches(
    runs: Iterable[Run], n: int = PROFILES_PER_RUN
) -> Iterator[list[Run]]:
    """Split sorted runs into the largest batches that `choose_per_run` can process in one call."""
    batch = []
    for run in runs:
        exceeds_limit = n * (len(batch) + 1) > MAX_PARTIAL_K
        if batch and (exceeds_limit or run.hour - batch[0].hour >= _MAX_SPAN):
            yield batch
            batch = []
        batch.append(run)
    if batch:
        yield batch


def choose_per_run(
    casts: DataFrame,
    excluded: DataFrame,
    runs: list[Run],
    n: int = PROFILES_PER_RUN,
    earlier: Totals | None = None,
) -> DataFrame:
    """Select authors as if `select_most_active` ran once per run, on the casts before that run.

    `runs` must be one batch from `split_run_batches`. Each selection depends on the previous ones,
    but the batch selects at most k = n * len(runs) authors. Counts never decrease, so an author
    outside the top k in the hour of their latest cast can never be selected with that count. Spark
    prunes the authors to at most k candidates per hour, regardless of data size, and only those
    are processed sequentially. `earlier` must only count casts from before the first run.
    """
    first_hour = runs[0].hour
    last_hour = runs[-1].hour
    if last_hour - first_hour >= _MAX_SPAN:
        raise ValueError(f"runs must lie within {_MAX_SPAN}")
    tag_by_slot = {(run.hour - first_hour) // HOUR: run.tag for run in runs}

    # A cast's slot is the earliest hour whose run would include it, as an offset from the first run.
    hour_offset = hours_since_epoch(
        col("ts") + lit(HOUR - RUN_DELAY)
    ) - hours_since_epoch(timestamp_literal(first_hour))
    slot = greatest(hour_offset, lit(0)).alias("slot")
    visible_casts = casts.where(col("ts") < timestamp_literal(last_hour + RUN_DELAY))
    slot_counts = visible_casts.groupBy("fid", slot).agg(
        count_distinct("hash").alias("added")
    )
    if earlier is not None:
        prior_totals = _prune_earlier_totals(
            earlier, visible_casts, excluded, n * len(runs)
        )
        slot_counts = slot_counts.union(
            prior_totals.selectExpr("fid", "0", "num_casts")
        )
        slot_counts = slot_counts.groupBy("fid", "slot").agg(
            F.sum("added").alias("added")
        )
    eligible = slot_counts.join(excluded.select("fid"), "fid", "left_anti")
    running_total = F.sum("added").over(Window.partitionBy("fid").orderBy("slot"))
    cumulative_counts = eligible.select("slot", "fid", running_total.alias("num_casts"))
    candidates = top_k(
        cumulative_counts, ["slot"], [desc("num_casts"), "fid"], n * len(runs)
    )

    def select_authors(candidates_pdf: pd.DataFrame) -> pd.DataFrame:
        return _choose_sequentially(candidates_pdf, tag_by_slot, n)

    schema = "batch_tag string, rank int, fid bigint, num_casts bigint"
    return candidates.groupBy().applyInPandas(select_authors, schema)


def _top_eligible_authors(
    activity: DataFrame, excluded: DataFrame, k: int
) -> DataFrame:
    eligible = join_dimension(activity, excluded.select("fid"), "fid", "left_anti")
    return eligible.orderBy(desc("num_casts"), "fid").limit(k)


def _prune_earlier_totals(
    earlier: Totals, casts: DataFrame, excluded: DataFrame, k: int
) -> DataFrame:
    """Return the rows of `earlier` that can affect the top `k`, without shuffling the rest.

    An author outside the current top `k` can only enter it through new `casts`. An author's latest
    row ranks above their older ones, so the top `k` authors are in the first k * versions rows.
    """
    top_authors = _top_eligible_authors(earlier.rows, excluded, k * earlier.versions)
    return latest_activity(
        top_authors.unionByName(bloom_prefilter(earlier.rows, casts, "fid"))
    )


def _choose_sequentially(
    candidates: pd.DataFrame, tag_by_slot: dict[int, str], n: int
) -> pd.DataFrame:
    updates = {
        slot: zip(group.fid, group.num_casts)
        for slot, group in candidates.groupby("slot")
    }
    candidate_counts = {}
    selected_fids = set()
    selections = []
    for slot in range(max(tag_by_slot) + 1):
        candidate_counts.update(
            (fid, count)
            for fid, count in updates.get(slot, ())
            if fid not in selected_fids
        )
        if slot in tag_by_slot:
            top_fids = heapq.nsmallest(
                n, candidate_counts, key=lambda fid: (-candidate_counts[fid], fid)
            )
            selected_fids.update(top_fids)
            for rank, fid in enumerate(top_fids, start=1):
                selections.append(
                    (tag_by_slot[slot], rank, fid, candidate_counts.pop(fid))
                )
    return pd.DataFrame(selections, columns=["batch_tag", "rank", "fid", "num_casts"])
