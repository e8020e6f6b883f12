"""Category and language classifiers trained on the worker's noisy labels.

Both use multinomial naive Bayes, which trains in one aggregation pass and is robust to label noise.
The model is stored as two tables that are joined with the casts, so there is no limit on the number
of terms or labels.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    coalesce,
    col,
    count_distinct,
    count_if,
    explode,
    expr,
    greatest,
    lit,
    log,
    log1p,
    lower,
    min_by,
    regexp_extract_all,
    regexp_replace,
    row_number,
    struct,
    when,
)

from feedlake.functions.text import has_letter, tokens
from feedlake.operators.feature_files import latest_features
from feedlake.operators.joins import join_dimension
from feedlake.operators.ranking import deduplicate
from feedlake.operators.text_stages import UNDETERMINED
from feedlake.sources.scratch import materialize

_SMOOTHING = 0.1
# Added to every text to count the texts per label and make the most frequent label a candidate.
_SENTINEL_TERM = ""
# Decimal sums are order-independent, so identical texts get identical predictions.
_EVIDENCE_TYPE = "decimal(8, 6)"
# Target number of (cast, label) pairs scored per task.
_CANDIDATES_PER_TASK = 250_000


def get_labelled_texts(
    casts: DataFrame, feature_rows: DataFrame, label_col: str
) -> DataFrame:
    """Return each cast's `hash`, `ts` and `text`, with the worker's latest `label_col` as `label`."""
    labels = latest_features(feature_rows, label_col).withColumnRenamed(
        label_col, "label"
    )
    return deduplicate(casts, "hash", "ts", "text").join(labels, "hash", "left")


def train_categories(examples: DataFrame, path: str) -> None:
    """Train the category model on labelled rows from `get_labelled_texts` and save it to `path`."""
    _train(examples, _category_terms(), path)


def predict_categories(casts: DataFrame, path: str) -> DataFrame:
    """Add the `predicted` category and its `confidence`; null if there was no training data."""
    return casts.join(_predict(casts, _category_terms(), path), "hash", "left")


def train_languages(examples: DataFrame, path: str) -> None:
    """Train the language model on labelled rows from `get_labelled_texts` and save it to `path`."""
    _train(examples, _char_ngram_terms(), path)


def predict_languages(casts: DataFrame, path: str) -> DataFrame:
    """Add the `predicted` language; 'und' if the text has no letters or there was no training data."""
    predictions = _predict(casts.filter(has_letter("text")), _char_ngram_terms(), path)
    labelled = casts.join(predictions.drop("confidence"), "hash", "left")
    return labelled.fillna(UNDETERMINED, "predicted")


def _category_terms() -> Column:
    return tokens("text")


def _char_ngram_terms() -> Column:
    """Split words into chunks of up to three letters, or one in caseless scripts such as Japanese.

    Links and mentions are removed because they are language-independent.
    """
    cleaned = regexp_replace(
        lower(coalesce("text", lit(""))), r"https?://\S+|@\w+", " "
    )
    return regexp_extract_all(cleaned, lit(r"\p{Ll}{1,3}|\p{L}"), 0)


def _train(examples: DataFrame, terms: Column, path: str) -> None:
    """Write each label's `prior`, unseen-term log probability (`per_term`) and term `evidence`."""
    occurrences = examples.dropna(subset="label").select("label", _explode_terms(terms))
    counts = materialize(occurrences.groupBy("term", "label").count(), "term-counts")
    count = col("count")
    is_sentinel = col("term") == _SENTINEL_TERM
    doc_count = F.sum(when(is_sentinel, count))
    num_casts, num_terms = counts.agg(doc_count, count_distinct("term")).first()
    unseen_log_prob = log(
        _SMOOTHING / (F.sum(count) - doc_count + _SMOOTHING * num_terms)
    )
    prior = doc_count / num_casts
    labels = counts.groupBy("label").agg(
        prior.alias("prior"), unseen_log_prob.alias("per_term")
    )
    labels.write.parquet(f"{path}/labels")

    # Flag one row per term so that a text's in-vocabulary terms can be counted after the join.
    is_first_label = row_number().over(Window.partitionBy("term").orderBy("label")) == 1
    evidence = (
        when(is_sentinel, 0).otherwise(log1p(count / _SMOOTHING)).cast(_EVIDENCE_TYPE)
    )
    fallback = counts.filter(is_sentinel).orderBy(count.desc(), "label").limit(1)
    weights = {"evidence": evidence, "counts_term": is_first_label & ~is_sentinel}
    model = (
        counts.filter(~is_sentinel).union(fallback).withColumns(weights).drop("count")
    )
    model.write.parquet(f"{path}/terms")


def _predict(casts: DataFrame, terms: Column, path: str) -> DataFrame:
    """Predict a label per `hash`, choosing among the most frequent and those with a matching term."""
    weights = casts.sparkSession.read.parquet(f"{path}/terms")
    labels = casts.sparkSession.read.parquet(f"{path}/labels")
    # Each cast fans out to one row per label, which Spark cannot estimate when sizing partitions.
    min_partitions = math.ceil(casts.count() * labels.count() / _CANDIDATES_PER_TASK)
    num_partitions = max(
        min_partitions, casts.sparkSession.sparkContext.defaultParallelism
    )
    texts = deduplicate(casts.repartition(num_partitions, "hash"), "hash", "text")
    matches = join_dimension(
        texts.select("hash", _explode_terms(terms)), weights, "term"
    )
    # This only shuffles again if the join changed the partitioning.
    matches = matches.repartition(num_partitions, "hash")
    by_label = matches.groupBy("hash", "label").agg(
        F.sum("evidence").alias("evidence"), count_if("counts_term").alias("num_terms")
    )
    candidates = join_dimension(by_label, labels, "label")
    cast_window = Window.partitionBy("hash")
    unseen_score = F.sum("num_terms").over(cast_window) * col("per_term")
    scores = {
        "unseen": unseen_score,
        "score": log("prior") + unseen_score + col("evidence"),
    }
    scored = candidates.withColumns(scores).withColumn(
        "best", F.max("score").over(cast_window)
    )
    # Pool the labels with no matching terms, approximating their `per_term` by the top label's.
    remaining_prior = greatest(1 - F.sum("prior"), lit(0))
    sort_key = struct(-col("score"), "label")
    remaining_odds = min_by(expr("exp(unseen - best)"), sort_key)
    normaliser = F.sum(expr("exp(score - best)")) + remaining_prior * remaining_odds
    prediction = min_by("label", sort_key).alias("predicted")
    return scored.groupBy("hash").agg(prediction, (1 / normaliser).alias("confidence"))


def _explode_terms(terms: Column) -> Column:
    return explode(array_distinct(array_append(terms, _SENTINEL_TERM))).alias("term")
