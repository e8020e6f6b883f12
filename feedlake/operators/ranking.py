"""Deduplication, top-k per group and global running totals."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, row_number, spark_partition_id

from feedlake.sources.scratch import materialize

# Largest `k` for which Spark pushes the window group limit down to the map tasks.
MAX_PARTIAL_K = 1_000


def deduplicate(df: DataFrame, key: str, *columns: Column | str) -> DataFrame:
    """Select `key` and `columns`, keeping one row per key to drop duplicate deliveries."""
    return df.select(key, *columns).dropDuplicates([key])


def top_k(
    df: DataFrame, partition_by: list[str], order_by: list[Column | str], k: int
) -> DataFrame:
    """Return the first `k` rows of each group, with a 1-based `rank` column.

    For `k` up to `MAX_PARTIAL_K`, even a skewed group shuffles only `k` rows per map task.
    """
    rank = row_number().over(Window.partitionBy(*partition_by).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= k)


def first_per_key(
    df: DataFrame, partition_by: list[str], order_by: list[Column | str]
) -> DataFrame:
    """Return the first row of each group with all its columns."""
    return top_k(df, partition_by, order_by, 1).drop("rank")


def with_running_total(
    df: DataFrame, output_col: str, amount: Column, order_by: list[Column | str]
) -> DataFrame:
    """Add a global running total of `amount`. The `order_by` ordering must have no ties.

    Each range partition is summed in its own task; only the partition totals are combined globally.
    """
    partitioned = df.repartitionByRange(*order_by).withColumn(
        "_range", spark_partition_id()
    )
    partitioned = materialize(partitioned, "ranges")
    amount_sum = F.sum(amount)
    offset = (F.sum(amount_sum).over(Window.orderBy("_range")) - amount_sum).alias(
        "_before"
    )
    with_offsets = partitioned.join(
        broadcast(partitioned.groupBy("_range").agg(offset)), "_range"
    )
    local_running_total = amount_sum.over(
        Window.partitionBy("_range").orderBy(*order_by)
    )
    return with_offsets.withColumn(
        output_col, col("_before") + local_running_total
    ).drop("_range", "_before")
