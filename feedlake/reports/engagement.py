"""Reports on engagement by cast, author and cast age."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    least,
    lit,
    to_date,
    try_divide,
    when,
)

from feedlake.functions.clock import ENGAGEMENT_WAIT, floor_to_hour
from feedlake.operators.channels import resolve_channels, with_all_channels
from feedlake.operators.engagement import (
    all_events,
    reaction_events,
    reactions_per_cast,
    with_target,
)
from feedlake.operators.joins import join_dimension
from feedlake.operators.ranking import first_per_key, deduplicate, top_k


def hourly_top(casts: DataFrame, reactions: DataFrame, k: int = 10) -> DataFrame:
    """Return the `k` casts with the most reactions and replies in each clock hour."""
    events = all_events(casts, reactions).withColumn("hour_start", floor_to_hour("ts"))
    unique_events = events.select("event_id", "hash", "fid", "hour_start").distinct()
    scores = unique_events.groupBy("hash", "hour_start").agg(
        count("*").alias("score"), count_distinct("fid").alias("num_users")
    )
    scored_casts = scores.join(deduplicate(casts, "hash", "fid"), "hash")
    ranked = top_k(scored_casts, ["hour_start"], [desc("score"), "hash"], k)
    return ranked.select("hour_start", "rank", "hash", "fid", "score", "num_users")


def maturity_curve(casts: DataFrame, reactions: DataFrame) -> DataFrame:
    """Count events by kind and cast age in hours, from -1 (before posting) to 72 (or more)."""
    events = all_events(casts, reactions).drop("fid")
    matched_events = with_target(events, casts, col("ts").alias("posted_at"))
    age = least(col("ts") - col("posted_at"), lit(ENGAGEMENT_WAIT))
    whole_hours = age.cast("interval hour").cast("int")
    age_hours = when(col("ts") < col("posted_at"), -1).otherwise(whole_hours)
    counts = matched_events.groupBy("kind", age_hours.alias("age_hours")).agg(
        count("*").alias("num_events")
    )
    kind_window = Window.partitionBy("kind")
    running_total = F.sum("num_events").over(kind_window.orderBy("age_hours"))
    return counts.withColumn(
        "cumulative_share", running_total / F.sum("num_events").over(kind_window)
    )


def bot_performance(
    casts: DataFrame, reactions: DataFrame, channels: DataFrame, bots: DataFrame
) -> DataFrame:
    """Compare mean 72-hour reactions for bot and non-bot casts in each channel with a bot cast."""
    bot_flags = bots.select("fid", lit(True).alias("by_bot")).distinct()
    channel_casts = casts.select("hash", "fid", "ts", "root_parent_url").dropna(
        subset="root_parent_url"
    )
    flagged_casts = join_dimension(channel_casts, bot_flags, "fid", "left").fillna(
        False, "by_bot"
    )
    group_keys = ["root_parent_url", "by_bot"]
    deadline = (col("ts") + lit(ENGAGEMENT_WAIT)).alias("deadline")
    events = reaction_events(reactions).select("event_id", "hash", "ts")
    eligible_events = with_target(events, flagged_casts, deadline, *group_keys).filter(
        col("ts") < col("deadline")
    )
    reaction_counts = eligible_events.groupBy(*group_keys).agg(
        count("*").alias("reactions")
    )
    cast_counts = flagged_casts.groupBy(*group_keys).agg(
        count_distinct("hash").alias("casts")
    )
    counts = cast_counts.join(reaction_counts, group_keys, "left").fillna(
        0, "reactions"
    )

    is_bot = col("by_bot")
    mean_reactions = col("reactions") / col("casts")
    per_url = counts.groupBy("root_parent_url").agg(
        F.sum(when(is_bot, col("casts")).otherwise(0)).alias("num_bot_casts"),
        F.sum(when(~is_bot, col("casts")).otherwise(0)).alias("num_other_casts"),
        F.max(when(is_bot, mean_reactions)).alias("bot_mean"),
        F.max(when(~is_bot, mean_reactions)).alias("other_mean"),
    )
    bot_url_stats = per_url.filter(col("num_bot_casts") > 0)
    return resolve_channels(bot_url_stats, channels, "root_parent_url").select(
        *("channel", "num_bot_casts", "num_other_casts", "bot_mean", "other_mean"),
        try_divide("bot_mean", "other_mean").alias("lift"),
    )


def author_summary(
    casts: DataFrame, reactions: DataFrame, channels: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Summarise each author's activity, top channel, and reactions given and received."""
    reactions_received = reactions_per_cast(reactions)
    is_reply = col("parent_hash").isNotNull().alias("is_reply")
    per_cast = deduplicate(casts, "hash", "fid", "ts", is_reply).join(
        reactions_received, "hash", "left"
    )
    activity = per_cast.groupBy("fid").agg(
        count("*").alias("num_casts"),
        count_if("is_reply").alias("num_replies"),
        count_distinct(to_date("ts")).alias("active_days"),
        F.max("ts").alias("last_ts"),
        F.sum("num_reactions").alias("reactions_received"),
    )
    reactions_given = reactions.groupBy("fid").agg(
        count_distinct("reaction_id").alias("reactions_given")
    )
    profile_flags = profiles.select("fid", lit(True).alias("has_profile"))
    summary = activity
    for df in (
        _top_channel_per_author(casts, channels),
        reactions_given,
        profile_flags,
    ):
        summary = summary.join(df, "fid", "left")
    defaults = {"reactions_received": 0, "reactions_given": 0, "has_profile": False}
    return summary.fillna(defaults).select(
        "fid",
        "num_casts",
        "num_replies",
        "active_days",
        "last_ts",
        "top_channel",
        *defaults,
    )


def _top_channel_per_author(casts: DataFrame, channels: DataFrame) -> DataFrame:
    cast_urls = casts.select("hash", "fid", "root_parent_url")
    channel_casts = with_all_channels(cast_urls, channels, "root_parent_url")
    counts = channel_casts.groupBy("fid", "channel").agg(
        count_distinct("hash").alias("num_casts")
    )
    top_channels = first_per_key(counts, ["fid"], [desc("num_casts"), "channel"])
    return top_channels.select("fid", col("channel").alias("top_channel"))
