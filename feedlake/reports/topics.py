"""Daily rollups by category and topic, and topic keyword extraction."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    count_distinct,
    desc,
    explode,
    grouping,
    to_date,
    when,
)

from feedlake.functions.text import tokens
from feedlake.operators.feature_files import latest_features
from feedlake.operators.ranking import deduplicate, top_k

UNLABELLED = -1


def daily_rollup(casts: DataFrame, feature_rows: DataFrame) -> DataFrame:
    """Count casts and exact distinct authors per day, by topic, by category and in total."""
    dated_casts = deduplicate(casts, "hash", "fid", to_date("ts").alias("day"))
    labelled_casts = dated_casts.join(
        latest_features(feature_rows, "category", "topic"), "hash", "left"
    )
    level = (
        when(grouping("topic") == 0, "topic")
        .when(grouping("category") == 0, "category")
        .otherwise("day")
    )
    groups = labelled_casts.fillna(UNLABELLED, ["category", "topic"]).rollup(
        "day", "category", "topic"
    )
    totals = groups.agg(
        level.alias("level"),
        count("*").alias("num_casts"),
        count_distinct("fid").alias("num_authors"),
    )
    return totals.filter(col("day").isNotNull()).select(
        "level", "day", "category", "topic", "num_casts", "num_authors"
    )


def extract_keywords(
    casts: DataFrame, feature_rows: DataFrame, k: int = 10
) -> DataFrame:
    """Return each topic's top `k` tokens, favouring those frequent in it and rare elsewhere.

    The score is the token's document frequency within the topic, multiplied by the topic's share
    of all labelled casts containing the token.
    """
    topics = latest_features(feature_rows, "topic").dropna()
    token = explode(array_distinct(tokens("text"))).alias("token")
    topic_tokens = (
        deduplicate(casts, "hash", "text").join(topics, "hash").select("topic", token)
    )
    counts = topic_tokens.groupBy("topic", "token").agg(count("*").alias("num_casts"))
    totals = counts.withColumn(
        "total_casts", F.sum("num_casts").over(Window.partitionBy("token"))
    )
    scored = totals.withColumn("score", F.pow("num_casts", 2) / col("total_casts"))
    ranked = top_k(scored, ["topic"], [desc("score"), "token"], k)
    return ranked.select("topic", "rank", "token", "num_casts", "total_casts", "score")
