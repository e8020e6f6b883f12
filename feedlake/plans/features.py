"""Run enrichment stages on casts and write their output partitioned by window."""

from pyspark.sql import DataFrame, SparkSession

from feedlake.functions.clock import format_window_tag
from feedlake.operators.ranking import deduplicate
from feedlake.operators.runs import collect_tags
from feedlake.operators.text_stages import Stage
from feedlake.operators.vector_stages import FeatureModel, with_vector_features
from feedlake.sources.batch_files import BatchFiles

_FEATURES_SCHEMA = """hash string, ts timestamp_ntz, fid bigint, batch_tag string, category bigint,
    category_similarity double, topic bigint, topic_similarity double, top_score string"""


def enriched_files(
    spark: SparkSession, root: str, schema: str | None = None
) -> BatchFiles:
    """Return the published casts by run, with all enrichment columns or only those in `schema`."""
    return BatchFiles(spark, f"{root}/enriched_casts", schema)


def label_files(spark: SparkSession, root: str) -> BatchFiles:
    return BatchFiles(
        spark, f"{root}/labels", "hash string, label string, batch_tag string"
    )


def run_stage(
    casts: DataFrame, name: str, stage: Stage, root: str, small_output: bool = False
) -> BatchFiles:
    """Apply a stage to every distinct cast and write the added columns, partitioned by window.

    If `small_output` is set, deduplication runs after the stage to avoid shuffling cast text.
    """
    enriched = stage(casts if small_output else casts.dropDuplicates(["hash"]))
    added_columns = [
        column for column in enriched.columns if column not in casts.columns
    ]
    output = enriched.select(
        "hash", *added_columns, format_window_tag("ts").alias("batch_tag")
    )
    if small_output:
        output = output.distinct()
    files = BatchFiles(
        casts.sparkSession, f"{root}/{name}", output.schema.toNullable().toDDL()
    )
    files.replace(output)
    return files


def build_features(
    casts: DataFrame, cast_embeddings: DataFrame, model: FeatureModel, root: str
) -> BatchFiles:
    """Score and classify casts, then write the feature table and a CSV copy of each window.

    `casts` must contain complete windows, because each window's partition is overwritten. Returns
    the feature table.
    """
    spark = casts.sparkSession
    features = with_vector_features(
        deduplicate(casts, "hash", "ts", "fid"), cast_embeddings, model
    )
    table = BatchFiles(spark, f"{root}/features", _FEATURES_SCHEMA)
    table.replace(features.withColumn("batch_tag", format_window_tag("ts")))
    window_tags = collect_tags(casts.select(format_window_tag("ts").alias("batch_tag")))
    BatchFiles(spark, f"{root}/features_csv", _FEATURES_SCHEMA, "csv").copy_from(
        table, window_tags
    )
    return table
