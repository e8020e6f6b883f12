"""Join the stage outputs into one row per cast and apply rule-based labels."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, length, lit, when

from feedlake.functions.text import has_link
from feedlake.operators.channels import with_first_channel
from feedlake.operators.feature_files import latest_features
from feedlake.operators.ranking import deduplicate
from feedlake.operators.vector_stages import get_valid_embeddings

LONG_TEXT_LENGTH = 320


def join_stage_outputs(
    casts: DataFrame,
    cast_embeddings: DataFrame,
    feature_rows: DataFrame,
    channels: DataFrame,
) -> DataFrame:
    """Return exactly one row per cast with its channel, embedding and labels (null if missing).

    Each input is deduplicated by hash, which leaves it partitioned by the join key.
    """
    labels = latest_features(feature_rows, "lang", "category", "topic")
    casts_with_channel = with_first_channel(casts, channels, "root_parent_url")
    return (
        deduplicate(casts_with_channel, "hash", "ts", "fid", "channel")
        .join(get_valid_embeddings(cast_embeddings), "hash", "left")
        .join(labels.withColumn("has_features", lit(True)), "hash", "left")
        .fillna(False, ["has_features"])
    )


def default_rules() -> dict[str, Column]:
    return content_rules() | context_rules()


def content_rules() -> dict[str, Column]:
    """Return the default predicates on a cast's source columns, keyed by label."""
    return {
        "reply": col("parent_hash").isNotNull(),
        "question": col("text").contains("?"),
        "link": has_link("text"),
        "long": length("text") > LONG_TEXT_LENGTH,
    }


def context_rules() -> dict[str, Column]:
    """Return the default predicates on a cast's `channel` and `category`, keyed by label."""
    return {
        "in_channel": col("channel").isNotNull(),
        "uncategorised": col("category").isNull(),
    }


def label_casts(
    casts: DataFrame, channels: DataFrame, rules: Mapping[str, Column] | None = None
) -> DataFrame:
    """Return `hash`, `label` and `batch_tag` for each rule a categorised, tagged cast matches."""
    rules = default_rules() if rules is None else rules
    matched_labels = array(*(when(rule, lit(label)) for label, rule in rules.items()))
    label = explode(matched_labels.cast("array<string>")).alias("label")
    casts_with_channel = with_first_channel(casts, channels, "root_parent_url")
    return casts_with_channel.select("hash", label, "batch_tag").filter(
        col("label").isNotNull()
    )
