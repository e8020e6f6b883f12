"""Count casts per category from independent cast and embedding streams."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit
from pyspark.sql.streaming import DataStreamWriter

from feedlake.functions.clock import floor_to_window
from feedlake.functions.vectors import is_valid_vector
from feedlake.operators.joins import bloom_prefilter
from feedlake.operators.merge import get_new_rows
from feedlake.operators.vector_stages import FeatureModel, with_nearest
from feedlake.sources.buckets import BucketedTable
from feedlake.sources.scratch import cached
from feedlake.sources.store import Store, Table, Transaction
from feedlake.streaming.sinks import transactional_sink

_CAST_CATEGORY_SCHEMA = "hash string, window_start timestamp_ntz, category bigint, category_similarity double"
# Unmatched casts and embeddings, buffered until the other side of the join arrives.
PENDING_JOIN_ROWS = Table("waiting_halves", _CAST_CATEGORY_SCHEMA)
# Casts matched to their embedding. The category is null if none was similar enough.
CATEGORISED_CASTS = Table("categorised_casts", _CAST_CATEGORY_SCHEMA)
CATEGORY_WINDOWS = Table(
    "category_windows",
    "window_start timestamp_ntz, category bigint, num_casts bigint, total_similarity double",
)

_WAITING = BucketedTable(PENDING_JOIN_ROWS, "hash")
_CATEGORISED = BucketedTable(CATEGORISED_CASTS, "hash")


def count_categories(
    casts: DataFrame, cast_embeddings: DataFrame, model: FeatureModel, store: Store
) -> DataStreamWriter:
    """Count each cast in the first micro-batch in which both it and its embedding are available.

    Either side may be arbitrarily late or duplicated, so no streaming state is used. Unmatched
    rows are buffered in a table, and duplicates of matched casts are dropped. Both lookups use
    tables bucketed by hash, so a micro-batch reads only the buckets for its own casts.
    """
    join_inputs = casts.select(
        "hash", floor_to_window("ts").alias("window_start")
    ).unionByName(
        cast_embeddings.filter(is_valid_vector("embedding", model.width)),
        allowMissingColumns=True,
    )
    return transactional_sink(
        join_inputs, store, "count_categories", partial(_process_batch, model)
    )


def category_window_counts(store: Store) -> DataFrame:
    """Return the running cast count and mean similarity per window and category."""
    mean_similarity = (col("total_similarity") / col("num_casts")).alias(
        "mean_similarity"
    )
    return store.read(CATEGORY_WINDOWS).select(
        "window_start", "category", "num_casts", mean_similarity
    )


def _process_batch(
    model: FeatureModel, batch: DataFrame, store: Store, changes: Transaction
) -> None:
    hashes = batch.select("hash")
    processed_df, pending_df = (
        bloom_prefilter(table.holding(store, hashes), hashes, "hash")
        for table in (_CATEGORISED, _WAITING)
    )
    new_df = get_new_rows(
        processed_df, with_nearest(batch, model, "category").drop("embedding"), "hash"
    )
    pending_df = pending_df.withColumn("waited", lit(True))
    join_inputs = pending_df.unionByName(new_df, allowMissingColumns=True)
    agg_exprs = (
        F.min(name).alias(name) for name in join_inputs.columns if name != "hash"
    )
    is_matched = isnotnull("window_start") & isnotnull("category_similarity")
    with cached(join_inputs.groupBy("hash").agg(*agg_exprs)) as merged_df:
        matched_df = merged_df.filter(is_matched)
        _WAITING.remove(changes, matched_df.filter("waited").select("hash"))
        _WAITING.append(changes, merged_df.filter(~is_matched & isnull("waited")))
        _CATEGORISED.append(changes, matched_df)
        _add_to_totals(matched_df.dropna(subset="category"), store, changes)


def _add_to_totals(matched_df: DataFrame, store: Store, changes: Transaction) -> None:
    deltas = matched_df.select(
        "window_start", "category", lit(1), "category_similarity"
    )
    totals = (
        store.read(CATEGORY_WINDOWS)
        .union(deltas)
        .groupBy("window_start", "category")
        .agg(
            F.sum("num_casts").alias("num_casts"),
            F.sum("total_similarity").alias("total_similarity"),
        )
    )
    changes.replace(CATEGORY_WINDOWS, totals)
