"""Filter parsed feed records, deduplicate them across providers, and report rejects and counts.

Every function takes the output of `feed_parsing.parse_responses`.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    max_by,
    struct,
    when,
)

from feedlake.operators.ranking import first_per_key

# The order in which a run reads its feeds. For duplicate casts, later providers take precedence.
PROVIDERS = ("native", "graph", "model")

ENGAGEMENT_COUNTS = ["likes_count", "recasts_count", "replies_count"]
FLAT_COLUMNS = [
    *("ts_text", "hash", "fid", "username", "text", "parent_hash", "parent_url"),
    *("root_parent_url", "profile_country", "follower_count", "following_count"),
    *("embed_url", "embed_hash", "embed_fid", "embed_username", "embed_text"),
    *ENGAGEMENT_COUNTS,
]


def provider_rank() -> Column:
    """Return the provider's 1-based position in the read order, or 0 for an unknown provider."""
    return array_position(lit(list(PROVIDERS)), col("provider"))


def latest_copy_order() -> list[Column]:
    """Return sort columns that order a run's records from last read to first read."""
    return [provider_rank().desc(), desc("response_id"), desc("pos")]


def filter_well_formed(parsed: DataFrame) -> DataFrame:
    return parsed.filter(col("pos").isNotNull() & col("defect").isNull())


def get_cast_records(parsed: DataFrame) -> DataFrame:
    """Return the well-formed records that have a cast hash."""
    return parsed.filter(col("hash").isNotNull())


def merge_providers(parsed: DataFrame, columns: list[str]) -> DataFrame:
    """Deduplicate by run and cast, keeping `columns` of the last record read, plus `num_copies`."""
    read_order = struct(provider_rank(), "response_id", "pos")
    merged = (
        get_cast_records(parsed)
        .groupBy("batch_tag", "hash")
        .agg(
            max_by(struct(*columns), read_order).alias("last"),
            count("*").alias("num_copies"),
        )
    )
    return merged.select("batch_tag", "hash", "last.*", "num_copies")


def get_first_seen_casts(parsed: DataFrame) -> DataFrame:
    """Return each cast's latest record from the first run in which it appears."""
    return first_per_key(
        get_cast_records(parsed), ["hash"], ["batch_tag", *latest_copy_order()]
    )


def get_last_seen_casts(parsed: DataFrame) -> DataFrame:
    """Return the latest record for each cast."""
    return first_per_key(
        get_cast_records(parsed), ["hash"], [desc("batch_tag"), *latest_copy_order()]
    )


def get_latest_authors(parsed: DataFrame) -> DataFrame:
    """Return the most recently fetched profile for each author."""
    order = [desc("fetched_at"), desc("response_id"), desc("pos")]
    latest = first_per_key(parsed.filter(col("fid").isNotNull()), ["fid"], order)
    return latest.select(
        "fid", "username", "follower_count", col("fetched_at").alias("updated_at")
    )


def get_rejected_records(parsed: DataFrame) -> DataFrame:
    """Return rejected bodies (at position -1) and records, with the reason and raw content."""
    is_bad_body = col("status") == "bad"
    is_malformed = col("defect").isNotNull()
    reason = (
        when(is_bad_body, "bad_body")
        .when(is_malformed, "malformed")
        .otherwise("null_hash")
    )
    return parsed.filter(
        col("hash").isNull() & (is_malformed | col("pos").isNotNull())
    ).select(
        "response_id",
        coalesce("pos", lit(-1)).alias("pos"),
        "provider",
        "batch_tag",
        reason.alias("reason"),
        coalesce("defect", lit("$.hash is null")).alias("detail"),
        "raw",
    )


def delivery_counts(parsed: DataFrame) -> DataFrame:
    """Count deliveries per run and provider, before and after validation and deduplication."""
    is_record = col("pos").isNotNull()
    count_conditions = {
        "num_responses": coalesce("pos", lit(0)) == 0,
        "num_bad": col("status") == "bad",
        "num_empty": col("status") == "empty",
        "num_records": is_record,
        "num_well_formed": is_record & col("defect").isNull(),
    }
    cast_counts = parsed.groupBy("batch_tag", "hash", "provider").agg(
        *(
            count_if(condition).alias(name)
            for name, condition in count_conditions.items()
        )
    )
    max_provider_rank = F.max(provider_rank()).over(
        Window.partitionBy("batch_tag", "hash")
    )
    is_retained = col("hash").isNotNull() & (provider_rank() == max_provider_rank)
    return (
        cast_counts.withColumn("kept", is_retained)
        .groupBy("batch_tag", "provider")
        .agg(
            *(F.sum(name).alias(name) for name in count_conditions),
            count("hash").alias("num_distinct"),
            count_if("kept").alias("num_kept"),
        )
    )
