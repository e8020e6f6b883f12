"""Evaluate models on later data and save the metrics alongside the model."""

import json
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    log1p,
    sqrt,
    stddev_pop,
    try_divide,
)

from feedlake.operators.ranking import with_running_total
from feedlake.sources.filesystem import FileSystem

log = logging.getLogger(__name__)


def report_evaluation(spark: SparkSession, path: str, metrics: dict) -> None:
    """Log the figures, and store them as `evaluation.json` in the model's folder."""
    log.info("model %s: %s", path, metrics)
    FileSystem(spark, path).write_text(
        f"{path}/evaluation.json", json.dumps(metrics, indent=2)
    )


def accuracy(predictions: DataFrame, path: str) -> dict:
    """Return the accuracy of `predicted` over the rows with a non-null `label`.

    Also writes per-label accuracy to the `accuracy_by_label` table in the model directory.
    """
    correct = col("predicted").eqNullSafe(col("label")).cast("double")
    labelled = predictions.dropna(subset="label")
    accuracy_expr = avg(correct).alias("accuracy")
    by_label = labelled.groupBy("label").agg(
        count("*").alias("num_casts"), accuracy_expr
    )
    by_label.write.parquet(f"{path}/accuracy_by_label")
    return labelled.agg(accuracy_expr).first().asDict()


def log_scale_errors(predictions: DataFrame) -> dict:
    """Return the RMSLE against `actual` counts of `predicted` and of the best constant baseline."""
    residual = log1p("predicted") - log1p("actual")
    errors = predictions.agg(
        sqrt(avg(residual * residual)).alias("model_error"),
        stddev_pop(log1p("actual")).alias("constant_error"),
    )
    return errors.first().asDict()


def area_under_curve(predictions: DataFrame) -> dict:
    """Return the exact ROC AUC of the score `chance` against `trended`, counting ties as half.

    The AUC is None if only one class is present.
    """
    class_counts = predictions.groupBy("chance").agg(
        count_if("trended").alias("yes"),
        count_if(~col("trended")).cast("double").alias("no"),
    )
    ranked = with_running_total(class_counts, "no_so_far", col("no"), ["chance"])
    concordant_pairs = F.sum(col("yes") * (col("no_so_far") - col("no") / 2))
    auc = try_divide(concordant_pairs, F.sum("yes") * F.sum("no"))
    return ranked.agg(auc.alias("area_under_curve")).first().asDict()
