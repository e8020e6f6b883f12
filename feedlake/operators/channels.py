"""Resolve cast URLs to channel ids.

URLs are matched exactly. A URL may map to several channels or to none.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct

from feedlake.operators.joins import join_dimension


def resolve_channels(totals: DataFrame, channels: DataFrame, url_col: str) -> DataFrame:
    """Replace `url_col` with `channel`, producing one row per matching channel.

    Intended for input already aggregated per URL, so that the join key is not skewed.
    """
    channel_ids = channels.select(col("url").alias(url_col), col("id").alias("channel"))
    return totals.join(channel_ids, url_col).drop(url_col)


def with_all_channels(df: DataFrame, channels: DataFrame, url_col: str) -> DataFrame:
    """Like `resolve_channels`, but for input that may be skewed by URL."""
    channel_ids = channels.select(col("url").alias(url_col), col("id").alias("channel"))
    return join_dimension(df, channel_ids, url_col).drop(url_col)


def with_first_channel(df: DataFrame, channels: DataFrame, url_col: str) -> DataFrame:
    """Add `channel`, the lowest matching channel id or null, without adding or dropping rows."""
    channel_ids = channels.groupBy(col("url").alias(url_col)).agg(
        F.min("id").alias("channel")
    )
    return join_dimension(df, channel_ids, url_col, "left")


def url_activity(casts: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Count distinct top-level casts as `num_casts`, grouped by `group_cols` and `parent_url`."""
    top_level_casts = casts.filter(col("parent_url").isNotNull())
    return top_level_casts.groupBy(*group_cols, "parent_url").agg(
        count_distinct("hash").alias("num_casts")
    )


def channel_activity(
    casts: DataFrame, channels: DataFrame, *group_cols: Column | str
) -> DataFrame:
    """Count distinct top-level casts as `num_casts`, grouped by `group_cols` and `channel`."""
    return resolve_channels(url_activity(casts, *group_cols), channels, "parent_url")
