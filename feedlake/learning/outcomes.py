"""Predict a cast's first-day reaction count and trending probability at posting time.

Both models are linear in the cast's content features and its author and channel history features.
Training uses leave-one-out encoding to prevent target leakage: each cast is excluded from its own
history aggregates. A model directory holds the weights and those aggregates.
"""

from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    exp,
    expm1,
    greatest,
    length,
    lit,
    log1p,
    struct,
)

from feedlake.functions.clock import timestamp_literal, seconds_between
from feedlake.functions.text import has_link
from feedlake.operators.engagement import reaction_events, with_target
from feedlake.operators.joins import find_hot_keys, salted_join
from feedlake.operators.ranking import deduplicate
from feedlake.sources.filesystem import FileSystem
from feedlake.sources.scratch import materialize

FIRST_DAY = timedelta(hours=24)

# Maps each history aggregate to its grouping key.
_HISTORY_KEYS = {"author_record": "fid", "channel_record": "root_parent_url"}
# Smoothing prior: a history of this many casts gets a weight of 0.5.
_PRIOR_CASTS = 3
# Most reactions arrive within this window, so casts newer than this at the cutoff are undercounted.
_LABEL_MATURITY = timedelta(hours=6)
_L2_PENALTY = 0.001


def train_first_day(
    casts: DataFrame, reactions: DataFrame, cutoff: datetime, path: str
) -> None:
    """Train the first-day reactions model on the casts and reactions before `cutoff`."""
    examples = _build_training_examples(casts, reactions, cutoff, path)
    if not examples.isEmpty():
        LinearRegression(labelCol="outcome", regParam=_L2_PENALTY).fit(examples).save(
            f"{path}/weights"
        )


def predict_first_day(casts: DataFrame, path: str) -> DataFrame:
    """Return each cast's `hash` and `predicted` reaction count; 0 if there was no training data."""
    if not _has_weights(casts, path):
        return deduplicate(casts, "hash", lit(0.0).alias("predicted"))
    scored = LinearRegressionModel.load(f"{path}/weights").transform(
        _features(casts, path)
    )
    return scored.select(
        "hash", expm1(greatest("prediction", lit(0.0))).alias("predicted")
    )


def train_trending(
    casts: DataFrame,
    reactions: DataFrame,
    trending: DataFrame,
    cutoff: datetime,
    path: str,
) -> None:
    """Train a classifier on whether the casts before `cutoff` appear in the trending table."""
    examples = with_trended(
        _build_training_examples(casts, reactions, cutoff, path), trending
    )
    if not examples.filter("trended").isEmpty():
        labelled = examples.withColumn("label", col("trended").cast("double"))
        LogisticRegression(regParam=_L2_PENALTY, tol=1e-4).fit(labelled).save(
            f"{path}/weights"
        )


def predict_trending(casts: DataFrame, path: str) -> DataFrame:
    """Return each cast's `hash` and `chance` of trending; 0 if training had no positive examples."""
    if not _has_weights(casts, path):
        return deduplicate(casts, "hash", lit(0.0).alias("chance"))
    scored = LogisticRegressionModel.load(f"{path}/weights").transform(
        _features(casts, path)
    )
    return scored.select("hash", vector_to_array(col("probability"))[1].alias("chance"))


def with_first_day_reactions(
    df: DataFrame, casts: DataFrame, reactions: DataFrame
) -> DataFrame:
    """Add `actual`, the cast's reaction count up to 24 hours after it was posted."""
    events = reaction_events(reactions).select("event_id", "hash", "ts")
    with_deadline = with_target(
        events, casts, (col("ts") + lit(FIRST_DAY)).alias("deadline")
    )
    counts = (
        with_deadline.filter("ts < deadline")
        .groupBy("hash")
        .agg(F.count("*").alias("actual"))
    )
    return df.join(counts, "hash", "left").fillna(0, "actual")


def with_trended(df: DataFrame, trending: DataFrame) -> DataFrame:
    """Add `trended`, whether the row's cast is in the trending table."""
    flags = trending.select("hash", lit(True).alias("trended")).dropna()
    return df.join(flags, "hash", "left").fillna(False, "trended")


def _build_training_examples(
    casts: DataFrame, reactions: DataFrame, cutoff: datetime, path: str
) -> DataFrame:
    """Return `features` and `outcome` for casts before `cutoff`; write history tables to `path`."""
    casts, reactions = (
        df.filter(col("ts") < timestamp_literal(cutoff)) for df in (casts, reactions)
    )
    labelled = with_first_day_reactions(
        _extract_content_features(casts), casts, reactions
    )
    labelled = materialize(labelled.withColumn("outcome", log1p("actual")), "outcomes")
    for name, key in _HISTORY_KEYS.items():
        history = _history_struct(F.count("*"), F.sum("outcome")).alias(name)
        labelled.groupBy(key).agg(history).write.parquet(f"{path}/{name}")
    leave_one_out = {
        name: _history_struct(
            col(name)["casts"] - 1, col(name)["total"] - col("outcome")
        )
        for name in _HISTORY_KEYS
    }
    label_immaturity = exp(
        -seconds_between("ts", timestamp_literal(cutoff))
        / _LABEL_MATURITY.total_seconds()
    )
    examples = _join_history_features(labelled, labelled, path).withColumns(
        leave_one_out
    )
    return materialize(
        examples.select("hash", "outcome", _assemble_features(label_immaturity)),
        "examples",
    )


def _features(casts: DataFrame, path: str) -> DataFrame:
    return _join_history_features(_extract_content_features(casts), casts, path).select(
        "hash", _assemble_features(unsettled=lit(0.0))
    )


def _content_feature_columns() -> dict[str, Column]:
    text = coalesce("text", lit(""))
    return {
        "is_reply": col("parent_hash").isNotNull(),
        "in_channel": col("root_parent_url").isNotNull(),
        "has_link": has_link(text),
        "is_question": text.contains("?"),
        "log_length": log1p(length(text)),
    }


def _extract_content_features(casts: DataFrame) -> DataFrame:
    feature_cols = (
        column.cast("double").alias(name)
        for name, column in _content_feature_columns().items()
    )
    return deduplicate(casts, "hash", "ts", *_HISTORY_KEYS.values(), *feature_cols)


def _history_struct(num_casts: Column, total: Column) -> Column:
    return struct(num_casts.alias("casts"), total.alias("total"))


def _join_history_features(
    features: DataFrame, source: DataFrame, path: str
) -> DataFrame:
    """Join the stored history aggregates. Hot keys are detected on `source`, a plain scan."""
    for name, key in _HISTORY_KEYS.items():
        history = features.sparkSession.read.parquet(f"{path}/{name}")
        features = salted_join(
            features, history, key, "left", find_hot_keys(source, key)
        )
    return features


def _assemble_features(unsettled: Column) -> Column:
    feature_cols = [*map(col, _content_feature_columns()), unsettled]
    for name in _HISTORY_KEYS:
        count, total = (
            coalesce(col(name)[field], lit(0)) for field in ("casts", "total")
        )
        smoothed_mean = total / (count + _PRIOR_CASTS)
        weight = count / (count + _PRIOR_CASTS)
        feature_cols += [
            smoothed_mean,
            weight,
            smoothed_mean * col("is_reply"),
            weight * col("is_reply"),
        ]
    return array_to_vector(array(*feature_cols)).alias("features")


def _has_weights(casts: DataFrame, path: str) -> bool:
    return FileSystem(casts.sparkSession, path).exists(f"{path}/weights")
