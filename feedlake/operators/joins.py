"""Many-to-few joins that handle skewed join keys.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle, which
is rare after deduplication. Jobs that can pre-aggregate to a few rows per key before joining do that
instead and do not need this module.
"""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from feedlake.operators.bounds import broadcast_limit, fits_broadcast
from feedlake.session import get_shuffle_partitions
from feedlake.sources.scratch import cached

# Maps the 64-bit hash of each hot key to its number of salts.
HotKeys = dict[int, int]
# A join function with one side already bound.
Join = Callable[[DataFrame], DataFrame]

# Keys with fewer rows than this are never worth salting.
_MIN_HOT_ROWS = 2_000
# No key outside the top 1,000 can account for more than 0.1% of the rows.
_MAX_HOT_KEYS = 1_000
_SAMPLE_FRACTION = 0.01
_SALTS_PER_PARTITION = 16
_MIN_PARTITION_ROWS = 100_000
# Number of 64-bit lanes in a Bloom filter block, and the size of a block stored as a row.
_BLOOM_LANES = 8
_BLOOM_BLOCK_BYTES = 96


def join_dimension(
    facts: DataFrame, dimension: DataFrame, on: str, how: str = "inner"
) -> DataFrame:
    """Join to a dimension, using a broadcast join if it is small enough and a salted join otherwise."""
    if fits_broadcast(dimension):
        return facts.join(broadcast(dimension), on, how)
    return salted_join(facts, dimension, on, how)


def bloom_prefilter(df: DataFrame, lookup_keys: DataFrame, on: str) -> DataFrame:
    """Drop nearly all rows with no match in `lookup_keys` ahead of a join, without shuffling `df`.

    The lookup keys go into a split-block Bloom filter (Putze, Sanders and Singler, 2007). Only
    non-empty blocks are broadcast, and the block count is capped to fit the broadcast limit. At the
    default limit, the false positive rate is about 1% for 17 million keys.
    """
    num_blocks = max(broadcast_limit(df.sparkSession) // _BLOOM_BLOCK_BYTES, 1)
    block_id = pmod(F.hash(on), num_blocks).alias("_block")
    bits = [
        f"shiftleft(1L, int(xxhash64(`{on}`) >> {6 * n} & 63))"
        for n in range(_BLOOM_LANES)
    ]
    lanes = {f"_lane{n}": expr(bit) for n, bit in enumerate(bits)}
    blocks = lookup_keys.groupBy(block_id).agg(
        *(bit_or(bit).alias(lane) for lane, bit in lanes.items())
    )
    probed = df.select("*", block_id).join(broadcast(blocks), "_block")
    all_bits_set = " AND ".join(
        f"({lane} & {bit}) != 0" for lane, bit in zip(lanes, bits)
    )
    return probed.filter(all_bits_set).drop("_block", *lanes)


def salted_join(
    many: DataFrame,
    few: DataFrame,
    on: str,
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Run an inner, left, semi or anti join, salting the hot keys of `many` to spread them over tasks.

    Only the rows of `few` with a hot key are replicated. Pass `hot` if it is already known or
    cheaper to compute upstream of `many`; it affects load balancing, never the result.
    """
    hot = find_hot_keys(many, on) if hot is None else hot
    return _salted_join(_add_salt(many, on, hot), few, on, how, hot)


@contextmanager
def repeated_join(many: DataFrame, on: str) -> Iterator[Join]:
    """Yield a reusable salted inner join that shuffles and sorts `many` once for all iterations."""
    spark, num_rows = many.sparkSession, many.count()
    hot = find_hot_keys(many, on, num_rows)
    join_keys = [on, "_salt"] if hot else [on]
    # Spark does not coalesce small cached partitions, and each adds overhead to every iteration.
    target_partitions = max(
        spark.sparkContext.defaultParallelism, num_rows // _MIN_PARTITION_ROWS
    )
    partitioned_df = _add_salt(many, on, hot).repartition(
        min(target_partitions, get_shuffle_partitions(spark)), *join_keys
    )
    with cached(partitioned_df.sortWithinPartitions(*join_keys)) as cached_df:
        # The planner only uses a cache's partitioning once the cache is materialized.
        cached_df.count()
        yield lambda few: _salted_join(cached_df, few.hint("merge"), on, "inner", hot)


def find_hot_keys(df: DataFrame, key: str, num_rows: int | None = None) -> HotKeys:
    """Return salt counts for keys, including null, that would each fill at least half a shuffle partition.

    Key frequencies are estimated from a sample. Pass `num_rows`, if known, to skip small tables.
    """
    if num_rows is not None and num_rows < _MIN_HOT_ROWS:
        return {}
    num_partitions = get_shuffle_partitions(df.sparkSession)
    sample = (
        df.select(key)
        .sample(_SAMPLE_FRACTION, seed=0)
        .select(xxhash64(key).alias("key"))
    )
    counts = (
        sample.rollup("key")
        .count()
        .filter(col("count") >= _MIN_HOT_ROWS * _SAMPLE_FRACTION)
    )
    top_counts = dict(counts.orderBy(desc("count")).take(_MAX_HOT_KEYS + 1))
    total = top_counts.pop(None, 0)
    partition_loads = {
        key_hash: count / total * num_partitions
        for key_hash, count in top_counts.items()
    }
    return {
        key_hash: math.ceil(load * _SALTS_PER_PARTITION)
        for key_hash, load in partition_loads.items()
        if load >= 0.5
    }


def _add_salt(many: DataFrame, on: str, hot: HotKeys) -> DataFrame:
    if not hot:
        return many
    # The salt is deterministic, so a retried task sends each row to the same partition. Hashing the
    # partition id as well spreads out exact duplicates.
    hashable_cols = [name for name, dtype in many.dtypes if "map<" not in dtype]
    salt = pmod(F.hash(spark_partition_id(), *hashable_cols), _num_salts(on, hot))
    return many.withColumn("_salt", salt)


def _salted_join(
    salted: DataFrame, few: DataFrame, on: str, how: str, hot: HotKeys
) -> DataFrame:
    if not hot:
        return salted.join(few, on, how)
    replicated = few.withColumn(
        "_salt", explode(sequence(lit(0), _num_salts(on, hot) - 1))
    )
    return salted.join(replicated, [on, "_salt"], how).drop("_salt")


def _num_salts(key: str, hot: HotKeys) -> Column:
    hashes = ", ".join(f"{key_hash}L" for key_hash in hot)
    entries = ", ".join(
        f"{key_hash}L, {salt_count}" for key_hash, salt_count in hot.items()
    )
    return expr(
        f"if(xxhash64(`{key}`) IN ({hashes}), map({entries})[xxhash64(`{key}`)], 1)"
    )
