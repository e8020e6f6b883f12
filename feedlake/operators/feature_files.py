"""Validation and type coercion for the enrichment worker's all-string feature files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    max_by,
    when,
)

from feedlake.functions.cells import (
    null_if_empty,
    parse_truncated_integer,
    parse_integer,
)


def check_rows(feature_rows: DataFrame) -> DataFrame:
    """Add a flag column for each validation check, plus an overall `is_bad` flag.

    `fid` must be numeric, and any fraction is truncated. `category` and `topic` must be integers
    or missing.
    """
    fid_is_number = parse_truncated_integer("fid").isNotNull()
    flags = {
        "bad_fid": ~fid_is_number,
        "cut_fid": fid_is_number & parse_integer("fid").isNull(),
        "bad_category": _is_bad_label("category"),
        "bad_topic": _is_bad_label("topic"),
    }
    is_bad = col("bad_fid") | col("bad_category") | col("bad_topic")
    return feature_rows.withColumns(flags).withColumn("is_bad", is_bad)


def validate_files(checked_rows: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate the `check_rows` flags and `extra_aggs` per file. One bad row invalidates a file."""
    flags = ("bad_fid", "cut_fid", "bad_category", "bad_topic")
    return checked_rows.groupBy("batch_tag").agg(
        count("*").alias("num_rows"),
        *(count_if(flag).alias(flag) for flag in flags),
        F.min(when(col("is_bad"), col("row_id"))).alias("first_bad_row_id"),
        (~bool_or("is_bad")).alias("valid"),
        *extra_aggs,
    )


def coerce_rows(feature_rows: DataFrame, *extra_cols: Column) -> DataFrame:
    """Cast the standard columns and append `extra_cols`. Missing or invalid values become null."""
    return feature_rows.select(
        "row_id",
        "batch_tag",
        "hash",
        parse_truncated_integer("fid").alias("fid"),
        null_if_empty("lang").alias("lang"),
        parse_integer("category").alias("category"),
        parse_integer("topic").alias("topic"),
        *extra_cols,
    )


def latest_features(feature_rows: DataFrame, *columns: str) -> DataFrame:
    """Return the typed `columns` of the latest row per hash, even if earlier rows have fewer nulls."""
    latest_values = (max_by(name, "row_id").alias(name) for name in columns)
    return coerce_rows(feature_rows).groupBy("hash").agg(*latest_values)


def category_activity(features: DataFrame) -> DataFrame:
    """Count distinct hashes in typed rows as `num_casts`, per run and category (including null)."""
    per_category = features.groupBy("batch_tag", "category")
    return per_category.agg(count_distinct("hash").alias("num_casts"))


def _is_bad_label(col_name: str) -> Column:
    return null_if_empty(col_name).isNotNull() & parse_integer(col_name).isNull()
