"""Reports on trending feeds over time. Each report takes parsed feed responses."""

import itertools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc,
    grouping,
    inline,
    lag,
    lead,
    lit,
    lower,
    min_by,
    regexp_extract,
    size,
    struct,
    try_divide,
    when,
)

from feedlake.functions.clock import hours_since_epoch, parse_hour_tag
from feedlake.operators.feeds import (
    ENGAGEMENT_COUNTS,
    PROVIDERS,
    latest_copy_order,
    get_cast_records,
)
from feedlake.operators.ranking import first_per_key, top_k


def total_engagement() -> Column:
    """Sum likes, recasts and replies, treating null as 0."""
    return sum(coalesce(name, lit(0)) for name in ENGAGEMENT_COUNTS)


def top_casts(parsed: DataFrame, k: int = 10, score: Column | None = None) -> DataFrame:
    """Return the top `k` casts per run and provider, scored on the provider's latest record."""
    scored = get_cast_records(parsed).withColumn(
        "score", total_engagement() if score is None else score
    )
    latest_first = [desc("response_id"), desc("pos")]
    latest_records = first_per_key(
        scored, ["batch_tag", "provider", "hash"], latest_first
    )
    ranked = top_k(
        latest_records, ["batch_tag", "provider"], [desc("score"), "hash"], k
    )
    return ranked.select("batch_tag", "provider", "rank", "hash", "fid", "score")


def identity_history(parsed: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each author's username and country across runs."""
    author_records = parsed.filter(col("fid").isNotNull())
    # Keep one row per author and run, so window partition size is bounded by the number of runs.
    snapshots = first_per_key(author_records, ["fid", "batch_tag"], latest_copy_order())
    author_window = Window.partitionBy("fid")
    ordered_window = author_window.orderBy("batch_tag")
    identity = struct("username", "profile_country")
    with_change_flags = snapshots.withColumns(
        {
            "begins": ~identity.eqNullSafe(lag(identity).over(ordered_window)),
            "position": count("*").over(ordered_window),
            "after_last": count("*").over(author_window) + 1,
        }
    )
    next_position = coalesce(lead("position").over(ordered_window), "after_last")
    return with_change_flags.filter("begins").select(
        "fid",
        col("batch_tag").alias("from_tag"),
        lead("batch_tag").over(ordered_window).alias("to_tag"),
        "username",
        "profile_country",
        (next_position - col("position")).alias("num_runs"),
    )


def trending_lifespans(parsed: DataFrame) -> DataFrame:
    """Return each cast's first and last trending run, provider count and longest hourly streak."""
    appearances = (
        get_cast_records(parsed)
        .groupBy("hash", "batch_tag", "provider")
        .agg(F.max("likes_count").alias("likes"))
    )
    hourly_appearances = appearances.withColumn(
        "hour", hours_since_epoch(parse_hour_tag("batch_tag"))
    )
    cast_window = Window.partitionBy("hash").orderBy("hour")
    is_streak_start = coalesce(
        col("hour") - lag("hour").over(cast_window) > 1, lit(True)
    )
    streak_start = F.max(when(is_streak_start, col("hour"))).over(cast_window)
    streaks = hourly_appearances.withColumn("streak", col("hour") - streak_start + 1)
    return streaks.groupBy("hash").agg(
        F.min("batch_tag").alias("first_tag"),
        F.max("batch_tag").alias("last_tag"),
        count_distinct("hour").alias("num_runs"),
        size(collect_set("provider")).cast("bigint").alias("num_providers"),
        F.max("streak").cast("bigint").alias("longest_streak"),
        F.max("likes").alias("max_likes"),
    )


def provider_overlap(parsed: DataFrame) -> DataFrame:
    """Compute cast counts, intersection size and Jaccard similarity per run and provider pair."""
    provider_flags = (
        bool_or((col("provider") == name) & col("hash").isNotNull()).alias(name)
        for name in PROVIDERS
    )
    pair_counts = (
        struct(
            lit(a).alias("provider_a"),
            lit(b).alias("provider_b"),
            count_if(a).alias("num_a"),
            count_if(b).alias("num_b"),
            count_if(col(a) & col(b)).alias("num_both"),
        )
        for a, b in itertools.combinations(PROVIDERS, 2)
    )
    per_cast = parsed.groupBy("batch_tag", "hash").agg(*provider_flags)
    per_run = per_cast.groupBy("batch_tag").agg(array(*pair_counts).alias("pairs"))
    union_size = col("num_a") + col("num_b") - col("num_both")
    return per_run.select("batch_tag", inline("pairs")).withColumn(
        "jaccard", try_divide("num_both", union_size)
    )


def link_hosts(parsed: DataFrame) -> DataFrame:
    """Aggregate trending casts by the URL host of their first embed."""
    host = regexp_extract(lower("embed_url"), r"\Ahttps?://(?:www\.)?([^/:?#]*)", 1)
    casts_with_host = (
        get_cast_records(parsed).withColumn("host", host).filter(col("host") != "")
    )
    return casts_with_host.groupBy("host").agg(
        count_distinct("hash").alias("num_casts"),
        count_distinct("fid").alias("num_authors"),
        F.min("batch_tag").alias("first_tag"),
        F.max("batch_tag").alias("last_tag"),
    )


def quoted_authors(parsed: DataFrame) -> DataFrame:
    """Return each quoted author's quote count, number of quoting users and most quoted cast."""
    quotes = get_cast_records(parsed).filter(col("embed_fid").isNotNull())
    # Aggregate by author and by cast in one pass so the feeds are parsed only once.
    grouping_sets = [["embed_fid"], ["embed_fid", "embed_hash"]]
    counts = quotes.groupingSets(grouping_sets, "embed_fid", "embed_hash").agg(
        (grouping("embed_hash") == 1).alias("is_total"),
        count_distinct("hash").alias("quotes"),
        count_distinct("fid").alias("quoters"),
    )
    sort_key = when(col("embed_hash").isNotNull(), struct(-col("quotes"), "embed_hash"))
    return counts.groupBy("embed_fid").agg(
        F.max(when(col("is_total"), col("quotes"))).alias("num_quotes"),
        F.max(when(col("is_total"), col("quoters"))).alias("num_quoters"),
        count("embed_hash").alias("num_quoted_casts"),
        min_by("embed_hash", sort_key).alias("top_hash"),
    )
