"""Reports on the stored trending table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    grouping,
    lit,
    lower,
)

from feedlake.functions.cells import null_if_empty
from feedlake.operators.channels import with_first_channel
from feedlake.operators.engagement import COUNT_COLUMNS, all_events, count_by_kind
from feedlake.operators.joins import join_dimension
from feedlake.operators.quantiles import exact_median
from feedlake.reports.feeds import total_engagement

_CUBE_LEVELS = ["both", "country", "channel", "all"]


def measure_count_staleness(
    trending: DataFrame, casts: DataFrame, reactions: DataFrame
) -> DataFrame:
    """Return each trending cast's stored engagement total, current counts and `growth`."""
    stored_df = trending.filter(col("hash").isNotNull())
    hashes = stored_df.select("hash")
    known_hashes = join_dimension(
        casts.select("hash"), hashes, "hash", "left_semi"
    ).distinct()
    current_df = count_by_kind(
        join_dimension(all_events(casts, reactions), hashes, "hash", "left_semi")
    )
    count_cols = list(COUNT_COLUMNS.values())
    joined_df = (
        stored_df.join(known_hashes, "hash")
        .join(current_df, "hash", "left")
        .fillna(0, count_cols)
    )
    return joined_df.select(
        "hash",
        total_engagement().alias("stored_total"),
        *("num_likes", "num_recasts", "num_replies"),
        (sum(map(col, count_cols)) - total_engagement()).alias("growth"),
    )


def country_channel_cube(trending: DataFrame, channels: DataFrame) -> DataFrame:
    """Aggregate trending casts by author country and channel, with subtotals ('*') and a total."""
    df = with_first_channel(trending, channels, "root_parent_url").select(
        coalesce(lower(null_if_empty("profile_country")), lit("unknown")).alias(
            "country"
        ),
        coalesce("channel", lit("none")).alias("channel"),
        *("fid", "likes_count", "follower_count"),
    )
    key_cols = ["level", "country", "channel"]
    level = lit(_CUBE_LEVELS)[grouping("country") * 2 + grouping("channel")].alias(
        "level"
    )
    totals = df.cube("country", "channel").agg(
        level,
        count("*").alias("num_casts"),
        count_distinct("fid").alias("num_authors"),
        coalesce(F.sum("likes_count"), lit(0)).alias("total_likes"),
    )
    grouping_sets = (["country", "channel"], ["country"], ["channel"], [])
    frequencies = (
        df.filter(col("follower_count").isNotNull())
        .groupingSets(
            [[*group_cols, "follower_count"] for group_cols in grouping_sets],
            *("country", "channel", "follower_count"),
        )
        .agg(level, count("*").alias("times"))
    )
    medians = exact_median(frequencies.fillna("*"), key_cols, "follower_count", "times")
    cube_df = totals.fillna("*").join(medians, key_cols, "left")
    return cube_df.withColumnRenamed("median", "median_followers")
