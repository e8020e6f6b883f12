"""Find the most similar channels for each channel by exact author overlap.

Computes the sparse product of the author-by-channel matrix with its transpose, one channel's row
at a time (Gustavson, 1978). For a top-k query, each row is truncated as soon as it is computed.

Tasks exchange *partials*. A partial records how many authors each of its `targets` shares with
each of its `others`. A channel set, with the number of authors who use exactly that set, is a
partial whose targets and others are the same. A partial sum of one channel's row is also a partial.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    count,
    explode,
    pmod,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from feedlake.functions.vectors import list_parent_indices
from feedlake.operators.joins import join_dimension
from feedlake.session import get_shuffle_partitions
from feedlake.sources.scratch import materialize

# Takes the shared author counts, the channel's author count and the other channels' author counts.
SimilarityFn = Callable[[np.ndarray, int, np.ndarray], np.ndarray]

# Above this size, shuffling a whole set to its channels' blocks is cheaper than expanding it first.
_LARGE_SET_SIZE = 500
_ENTRIES_PER_SUM = 1_000_000
_CLOSEST_SCHEMA = pa.schema(
    {
        "channel": pa.string(),
        "rank": pa.int32(),
        "other_channel": pa.string(),
        "num_shared": pa.int64(),
        "closeness": pa.float64(),
    }
)


def jaccard(shared: np.ndarray, own: int, others: np.ndarray) -> np.ndarray:
    return shared / (own + others - shared)


def closest_channels(
    channel_authors: DataFrame, k: int | None, similarity_fn: SimilarityFn
) -> DataFrame:
    """For each `channel`, return the `k` most similar channels that share at least one `fid`.

    Each row has an `other_channel` with its `rank`, `num_shared` and `closeness`. Ties are broken
    by ascending `other_channel`. If `k` is None, all overlapping channels are returned.
    """

    def rank_neighbours(partials: pa.Table) -> pa.Table:
        batches = []
        for channel, row in _sum_by_target(partials):
            is_self = pc.equal(row.field("channel"), channel)
            names, sizes, shared = row.filter(pc.invert(is_self)).flatten()
            channel_size = row.filter(is_self)[0]["size"].as_py()
            scores = similarity_fn(shared.to_numpy(), channel_size, sizes.to_numpy())
            top_indices = np.argsort(-scores, kind="stable")[:k]
            rank_columns = [
                [channel] * len(top_indices),
                np.arange(1, len(top_indices) + 1),
            ]
            neighbour_columns = [
                names.take(top_indices),
                shared.take(top_indices),
                scores[top_indices],
            ]
            batches.append(
                pa.record_batch(
                    rank_columns + neighbour_columns, schema=_CLOSEST_SCHEMA
                )
            )
        return pa.Table.from_batches(batches, _CLOSEST_SCHEMA).combine_chunks()

    def get_block_id(channel: Column) -> Column:
        return pmod(
            xxhash64(channel), 4 * get_shuffle_partitions(channel_authors.sparkSession)
        )

    sets = materialize(_channel_sets(channel_authors), "channel-sets")
    is_large = size("targets") > _LARGE_SET_SIZE
    partials = (
        sets.filter(~is_large)
        .mapInArrow(_partial_sums, sets.schema)
        .union(sets.filter(is_large))
    )
    replicated = partials.withColumn(
        "block", explode(array_distinct(transform("targets", get_block_id)))
    )
    block_targets = F.filter(
        "targets", lambda channel: get_block_id(channel) == col("block")
    )
    schema = "channel string, rank int, other_channel string, num_shared bigint, closeness double"
    return (
        replicated.withColumn("targets", block_targets)
        .groupBy("block")
        .applyInArrow(rank_neighbours, schema)
    )


def _channel_sets(channel_authors: DataFrame) -> DataFrame:
    """Build one partial per distinct channel set. Set size is bounded by the number of channels."""
    distinct_pairs = materialize(
        channel_authors.select("fid", "channel").distinct(), "channel-authors"
    )
    sizes = materialize(
        distinct_pairs.groupBy("channel").agg(count("*").alias("size")), "sizes"
    )
    channel_set = sort_array(collect_list(struct("channel", "size"))).alias("used")
    sets = (
        join_dimension(distinct_pairs, sizes, "channel")
        .groupBy("fid")
        .agg(channel_set)
        .groupBy("used")
        .count()
    )
    others = transform(
        "used", lambda channel: channel.withField("shared", col("count"))
    )
    return sets.select(col("used.channel").alias("targets"), others.alias("others"))


def _partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for partials in _chunk_batches(batches):
        for channel, row in _sum_by_target(partials):
            others = pa.ListArray.from_arrays([0, len(row)], row)
            yield pa.record_batch({"targets": [[channel]], "others": others})


def _chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Combine record batches into tables small enough to fit in a task's memory."""
    buffer, num_entries = [], 0
    for batch in batches:
        buffer.append(batch)
        num_entries += len(batch["others"].flatten())
        if num_entries >= _ENTRIES_PER_SUM:
            yield pa.Table.from_batches(buffer)
            buffer, num_entries = [], 0
    if num_entries:
        yield pa.Table.from_batches(buffer)


def _sum_by_target(partials: pa.Table) -> Iterator[tuple[str, pa.StructArray]]:
    """Yield each target and its summed partials (`channel`, `size`, `shared`) in channel order."""
    targets, others = (
        partials[name].combine_chunks() for name in ("targets", "others")
    )
    names, sizes, shared = others.flatten().flatten()
    channel_ids = pc.rank(names, tiebreaker="dense").to_numpy()
    lengths = others.value_lengths().to_numpy()
    end_offsets = lengths.cumsum()
    target_partials = pa.table(
        {"target": targets.flatten(), "part": list_parent_indices(targets)}
    )
    by_target = target_partials.group_by("target", use_threads=False).aggregate(
        [("part", "list")]
    )
    for target, index_list in zip(
        by_target["target"].to_pylist(), by_target["part_list"]
    ):
        partial_indices = index_list.values.to_numpy()
        entry_indices = np.repeat(
            end_offsets[partial_indices] - lengths[partial_indices].cumsum(),
            lengths[partial_indices],
        )
        entry_indices += np.arange(len(entry_indices))
        _, first_indices, inverse = np.unique(
            channel_ids[entry_indices], return_index=True, return_inverse=True
        )
        totals = np.bincount(inverse, shared.take(entry_indices).to_numpy()).astype(
            np.int64
        )
        fields = [
            names.take(entry_indices[first_indices]),
            sizes.take(entry_indices[first_indices]),
            totals,
        ]
        yield target, pa.StructArray.from_arrays(fields, ["channel", "size", "shared"])
