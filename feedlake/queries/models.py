"""Model queries: train each model, save it to a scratch folder, then reload it for inference."""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from feedlake.functions.clock import timestamp_literal
from feedlake.learning import (
    clustering,
    evaluation,
    outcomes,
    text_classifiers,
    word_vectors,
)
from feedlake.learning.forecast import forecast_day
from feedlake.learning.neighbours import find_similar_casts
from feedlake.learning.suggestions import suggest_channels
from feedlake.operators.vector_stages import get_valid_embeddings
from feedlake.sources.scratch import materialize, scratch_folder
from feedlake.sources.warehouse import Warehouse

# Train/test split: models are trained on data before this date and evaluated on the rest.
CUTOFF = datetime(2025, 2, 1)
FORECAST_DAY = datetime(2025, 2, 2)


def learned_category(
    spark: SparkSession, folder: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Predict each test cast's category from its text, alongside the worker's label."""
    train_df, test_df = _split_texts_by_time(
        Warehouse(spark, folder), "category", cutoff
    )
    path = scratch_folder(spark, "model")
    text_classifiers.train_categories(train_df, path)
    predictions = text_classifiers.predict_categories(test_df, path).drop("ts", "text")
    return _evaluate_predictions(
        predictions, partial(evaluation.accuracy, path=path), path
    )


def learned_language(
    spark: SparkSession, folder: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Predict each test cast's language, in any script, alongside the worker's label."""
    train_df, test_df = _split_texts_by_time(Warehouse(spark, folder), "lang", cutoff)
    path = scratch_folder(spark, "model")
    text_classifiers.train_languages(train_df, path)
    predictions = text_classifiers.predict_languages(test_df, path).drop("ts", "text")
    return _evaluate_predictions(
        predictions, partial(evaluation.accuracy, path=path), path
    )


def learned_engagement(
    spark: SparkSession, folder: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Return predicted and actual first-day reaction counts for each test cast."""
    casts, reactions = Warehouse(spark, folder).tables("casts", "reactions")
    test_df = casts.filter(_is_at_or_after(cutoff))
    path = scratch_folder(spark, "model")
    outcomes.train_first_day(casts, reactions, cutoff, path)
    with_actuals = outcomes.with_first_day_reactions(
        outcomes.predict_first_day(test_df, path), test_df, reactions
    )
    predictions = with_actuals.select("hash", "actual", "predicted")
    return _evaluate_predictions(predictions, evaluation.log_scale_errors, path)


def learned_trending_chance(
    spark: SparkSession, folder: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Predict each test cast's probability of trending, alongside the actual outcome."""
    warehouse = Warehouse(spark, folder)
    path = scratch_folder(spark, "model")
    casts, reactions, trending = warehouse.tables(
        "casts", "reactions", "trending_casts"
    )
    outcomes.train_trending(casts, reactions, trending, cutoff, path)
    probabilities = outcomes.predict_trending(
        casts.filter(_is_at_or_after(cutoff)), path
    )
    predictions = outcomes.with_trended(probabilities, trending).select(
        "hash", "trended", "chance"
    )
    return _evaluate_predictions(predictions, evaluation.area_under_curve, path)


def learned_channel_suggestions(
    spark: SparkSession, folder: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Recommend five new channels per author, based on where similar authors post."""
    inputs = Warehouse(spark, folder).tables("casts", "channels")
    return suggest_channels(*inputs, cutoff, scratch_folder(spark, "model"))


def learned_channel_forecast(
    spark: SparkSession, folder: str, day: datetime = FORECAST_DAY
) -> DataFrame:
    """Return forecast and actual cast counts per channel and window for the given day."""
    return forecast_day(*Warehouse(spark, folder).tables("casts", "channels"), day)


def learned_topic_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Refit topic centroids on all valid embeddings and assign each cast to a cluster."""
    embeddings = get_valid_embeddings(Warehouse(spark, folder).table("cast_embeddings"))
    embeddings = materialize(embeddings, "embeddings")
    path = scratch_folder(spark, "model")
    clustering.fit_topics(embeddings, path)
    return clustering.assign_topics(embeddings, path)


def learned_text_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Embed each cast's text as a dense vector that captures semantic similarity."""
    casts = Warehouse(spark, folder).table("casts")
    path = scratch_folder(spark, "model")
    word_vectors.fit_word_vectors(casts, path)
    return word_vectors.embed_texts(casts, path)


def approx_similar_casts(spark: SparkSession, folder: str) -> DataFrame:
    """Find five approximate nearest neighbours for each cast with a valid embedding."""
    return find_similar_casts(
        get_valid_embeddings(Warehouse(spark, folder).table("cast_embeddings"))
    )


def _is_at_or_after(cutoff: datetime) -> Column:
    return col("ts") >= timestamp_literal(cutoff)


def _split_texts_by_time(
    warehouse: Warehouse, cell: str, cutoff: datetime
) -> list[DataFrame]:
    """Split labelled texts into train (before the cutoff) and test (at or after it) sets."""
    texts = text_classifiers.get_labelled_texts(
        *warehouse.tables("casts", "feature_rows"), cell
    )
    texts = materialize(texts, "labelled-texts")
    return [
        texts.filter(~_is_at_or_after(cutoff)),
        texts.filter(_is_at_or_after(cutoff)),
    ]


def _evaluate_predictions(
    predictions: DataFrame, score: Callable[[DataFrame], dict], path: str
) -> DataFrame:
    predictions = materialize(predictions, "predictions")
    evaluation.report_evaluation(predictions.sparkSession, path, score(predictions))
    return predictions
