"""Pair each document with the next one by id, using a single shuffle and no global window."""

import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    col,
    explode,
    from_json,
    get,
    lead,
    lit,
    pmod,
    spark_partition_id,
    struct,
    when,
)

from feedlake.session import get_shuffle_partitions

_BLOCKS_PER_PARTITION = 2


def with_next_row(
    docs: DataFrame, *columns: str, ids: DataFrame | None = None
) -> DataFrame:
    """Return `doc_id`, `columns` and a `next` struct of the next row's `columns` by descending id.

    The last row wraps around to the first. Null ids sort last, ties are broken by the first of
    `columns`, and empty input gives empty output. `ids` optionally supplies the same `doc_id`
    values from a DataFrame that is cheaper to compute.

    Each block of ids is sorted independently. Its first row is also replicated to the end of the
    previous block so that `lead` works across block boundaries.
    """
    bounds = _block_upper_bounds(docs if ids is None else ids)
    doc_id = col("doc_id")
    bounds_array = from_json(lit(json.dumps(bounds)), "array<long>")
    num_above = when(doc_id.isNull(), len(bounds)).otherwise(
        _count_at_least(bounds_array, len(bounds), doc_id)
    )
    is_boundary = (
        get(bounds_array, col("_above") - 1) == doc_id if bounds else lit(True)
    )
    replica_flag = explode(when(is_boundary, lit([0, 1])).otherwise(lit([0])))
    replicated = docs.select("doc_id", *columns, num_above.alias("_above")).withColumn(
        "_guest", replica_flag
    )
    block = pmod(col("_above") - col("_guest"), max(len(bounds), 1))
    window = Window.partitionBy("_block").orderBy(
        "_guest", doc_id.desc_nulls_last(), columns[0]
    )
    next_row = struct(*(lead(name).over(window).alias(name) for name in columns))
    paired = (
        replicated.withColumn("_block", block)
        .withColumn("next", next_row)
        .filter("_guest = 0")
    )
    return paired.select("doc_id", *columns, "next")


def _block_upper_bounds(docs: DataFrame) -> list[int]:
    """Range-partition the ids into similarly sized blocks and return their maxima, descending."""
    num_blocks = _BLOCKS_PER_PARTITION * get_shuffle_partitions(docs.sparkSession)
    partitioned_ids = (
        docs.select("doc_id").dropna().repartitionByRange(num_blocks, "doc_id")
    )
    maxima = partitioned_ids.groupBy(spark_partition_id()).max("doc_id").collect()
    return sorted((max_id for _, max_id in maxima), reverse=True)


def _count_at_least(sorted_desc: Column, size: int, value: Column) -> Column:
    """Count the elements >= `value` in a descending array, using binary search."""

    def advance(count: Column, step: Column) -> Column:
        return when(
            get(sorted_desc, count + step - 1) >= value, count + step
        ).otherwise(count)

    return aggregate(
        lit([2**n for n in range(size.bit_length(), -1, -1)]), lit(0), advance
    )
