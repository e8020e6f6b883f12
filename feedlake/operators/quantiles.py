"""Exact medians of groups that are too large for one task."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, shiftright

_BUCKET_BITS = 16


def exact_median(
    frequencies: DataFrame, group_by: list[str], value_col: str, weight_col: str
) -> DataFrame:
    """Compute each group's `median` from the frequencies of its non-null integer values.

    Spark's built-in `median` holds all values of a group in one task. This first counts values in
    buckets of width 65,536, then sorts only the one or two buckets that contain the median.
    """
    bucketed = frequencies.withColumn("_bucket", shiftright(value_col, _BUCKET_BITS))
    bucket_sizes = bucketed.groupBy(*group_by, "_bucket").agg(
        F.sum(weight_col).alias("_size")
    )
    group_window = Window.partitionBy(*group_by)
    total = F.sum("_size").over(group_window)
    buckets = bucket_sizes.withColumns(
        {
            "_before": F.sum("_size").over(group_window.orderBy("_bucket"))
            - col("_size"),
            "_lower": shiftright(total + 1, 1),
            "_upper": shiftright(total, 1) + 1,
        }
    )
    median_buckets = buckets.filter(_contains_median_position(col("_size")))
    bucket_window = Window.partitionBy(*group_by, "_bucket").orderBy(value_col)
    preceding_count = (
        col("_before") + F.sum(weight_col).over(bucket_window) - col(weight_col)
    )
    candidates = bucketed.join(median_buckets, [*group_by, "_bucket"]).withColumn(
        "_before", preceding_count
    )
    median_values = candidates.filter(_contains_median_position(col(weight_col)))
    return median_values.groupBy(*group_by).agg(avg(value_col).alias("median"))


def _contains_median_position(size: Column) -> Column:
    """Check whether the `size` positions after `_before` include the lower or upper median."""
    return (col("_before") < col("_upper")) & (col("_before") + size >= col("_lower"))
