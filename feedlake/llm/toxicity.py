"""Grade toxicity severity with cumulative-link ordinal regression.

Features are a binary bag of words. All grade thresholds share one sparse weight vector, so a text's
probabilities of reaching each grade decrease monotonically and sum to its expected severity.
Scoring is a native Spark expression over the few words with a nonzero weight.
"""

import json
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_position,
    broadcast,
    col,
    collect_list,
    count_if,
    explode,
    first,
    from_json,
    greatest,
    lit,
    log,
    lower,
    monotonically_increasing_id,
    regexp_extract_all,
    sort_array,
    struct,
    xxhash64,
)

from feedlake.llm.expressions import let, text_or_empty
from feedlake.llm.frames import with_fields
from feedlake.llm.regression import fit_cumulative_logit, sigmoid
from feedlake.operators.joins import join_dimension
from feedlake.sources.scratch import cached, materialize

MAX_EXAMPLES = 30_000

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
_L1, _L2 = 4.0, 0.01
# Keeps the penalty finite for words that have no association with the grade.
_MIN_ASSOCIATION = 0.05


@dataclass(frozen=True)
class SeverityModel:
    """The `grades` seen in training, the `thresholds` between them, and per-word `weights`."""

    grades: tuple[int, ...]
    thresholds: tuple[float, ...]
    weights: dict[str, float]


def sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> DataFrame:
    """Return the `grade` and distinct `words` of up to `max_examples` distinct labelled texts.

    `labels` maps `doc_id` to `grade`, where 0 is clean. Labels with a null field or no matching
    document are ignored. If an id or text has several grades, the highest is used. Sampling is
    hash-based, so it does not depend on row order or partitioning.
    """
    labels_by_doc = labels.filter(col("grade").isNotNull()).groupBy("doc_id")
    matched_labels = labels_by_doc.agg(F.max("grade").cast("int").alias("grade")).join(
        docs.select("doc_id").distinct(), "doc_id"
    )
    sampled_labels = matched_labels.orderBy(xxhash64("doc_id")).limit(max_examples)
    texts = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    by_text = texts.groupBy(xxhash64(text_or_empty()).alias("digest"))
    deduplicated = by_text.agg(
        F.max("grade").alias("grade"), first("text").alias("text")
    )
    examples = deduplicated.select(
        "digest", "grade", array_distinct(_extract_words()).alias("words")
    )
    examples = materialize(examples, "toxicity-examples")
    # One id can map to several texts, so apply the limit again to the texts.
    sampled_digests = examples.select("digest").orderBy("digest").limit(max_examples)
    return examples.join(broadcast(sampled_digests), "digest", "left_semi").drop(
        "digest"
    )


def fit_severity(examples: DataFrame) -> SeverityModel:
    """Fit a model on the output of `sample_examples`, with L1 feature selection over all words.

    Few words get a nonzero weight, so only a working set is collected to the driver. After each
    fit, Spark checks every word's gradient against its penalty, and words that could improve the
    fit are added to the set. With no examples the model always predicts grade 0; with a single
    grade it always predicts that grade.
    """
    with cached(examples):
        grade_counts = dict(sorted(examples.groupBy("grade").count().collect())) or {
            0: 0
        }
        if len(grade_counts) == 1:
            return SeverityModel(tuple(grade_counts), (), {})
        penalties = {}
        while True:
            model = _fit_working_set(examples, penalties)
            if (
                not (
                    violations := _find_kkt_violations(examples, model, grade_counts)
                ).keys()
                - penalties.keys()
            ):
                return model
            penalties = dict(sorted((penalties | violations).items()))


def with_severity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """Add `toxic`, `expected_severity`, `toxic_chance` and the median `grade` for each full text.

    `toxic_chance` is the probability of a grade above 0, and `toxic` is true when it exceeds 0.5.
    A null text is treated as empty and scores like any text with no weighted words. Duplicate rows
    are preserved, and empty input gives empty output.
    """
    min_grade = model.grades[0]
    steps = np.diff(model.grades).tolist()

    def build_prediction(score: Column) -> Column:
        probs = [sigmoid(score - threshold) for threshold in model.thresholds]
        prob_steps = list(zip(probs, steps))
        toxic_prob = (
            lit(float(min_grade > 0)) if min_grade > 0 or not probs else probs[0]
        )
        expected = sum(
            (prob * step for prob, step in prob_steps), lit(float(min_grade))
        )
        median = sum(
            ((prob > 0.5).cast("int") * step for prob, step in prob_steps),
            lit(min_grade),
        )
        return struct(
            (toxic_prob > 0.5).alias("toxic"),
            expected.alias("expected_severity"),
            toxic_prob.alias("toxic_chance"),
            median.alias("grade"),
        )

    return with_fields(docs, let(_score(_extract_words(), model), build_prediction))


def _extract_words() -> Column:
    return regexp_extract_all(lower(text_or_empty()), lit(_WORD_PATTERN), 0)


def _score(words: Column, model: SeverityModel) -> Column:
    """Sum the distinct words' weights. A hash set, built once, first drops unweighted words."""
    weights = from_json(lit(json.dumps(model.weights)), "map<string, double>")
    features = array_distinct(
        F.filter(words, lambda word: word.isin(list(model.weights)))
    )
    return aggregate(
        sort_array(features), lit(0.0), lambda acc, word: acc + weights[word]
    )


def _fit_working_set(examples: DataFrame, penalties: dict[str, float]) -> SeverityModel:
    """Fit a model using only the words in `penalties` as features."""
    vocab_data = {
        "word": pa.array(list(penalties), pa.string()),
        "number": np.arange(len(penalties)),
    }
    vocab = examples.sparkSession.createDataFrame(pa.table(vocab_data))
    indexed = examples.withColumn("row", monotonically_increasing_id())
    occurrences = join_dimension(
        indexed.select("row", explode("words").alias("word")), vocab, "word"
    )
    row_features = occurrences.groupBy("row").agg(
        sort_array(collect_list("number")).alias("features")
    )
    training_data = indexed.join(row_features, "row", "left").selectExpr(
        "grade", "nvl(features, array())"
    )
    grades, features = training_data.toArrow().combine_chunks().to_batches()[0]
    levels, ranks = np.unique(grades, return_inverse=True)
    l1 = np.array(list(penalties.values()))
    weights, thresholds = fit_cumulative_logit(features, ranks, l1, _L2)
    nonzero_weights = {
        word: weight for word, weight in zip(penalties, weights.tolist()) if weight
    }
    return SeverityModel(
        tuple(levels.tolist()), tuple(thresholds.tolist()), nonzero_weights
    )


def _find_kkt_violations(
    examples: DataFrame, model: SeverityModel, grade_counts: dict[int, int]
) -> dict:
    """Return `{word: penalty}` for the words whose absolute gradient exceeds their L1 penalty."""
    cutpoints = lit([-np.inf, *model.thresholds, np.inf])
    rank = array_position(lit(list(grade_counts)), col("grade").cast("int")).cast("int")

    def compute_residual(score: Column) -> Column:
        return sigmoid(score - cutpoints[rank]) - sigmoid(cutpoints[rank - 1] - score)

    scored = examples.withColumn(
        "residual", let(_score(col("words"), model), compute_residual)
    )
    counts = array(*(count_if(col("grade") == grade) for grade in grade_counts)).alias(
        "counts"
    )
    occurrences = scored.select("grade", "residual", explode("words").alias("word"))
    word_stats = occurrences.groupBy("word").agg(
        F.sum("residual").alias("gradient"), counts
    )
    candidates = word_stats.select(
        "word",
        _adaptive_lasso_penalty(list(grade_counts.values())).alias("penalty"),
        "gradient",
    )
    return dict(candidates.filter("abs(gradient) > penalty").drop("gradient").collect())


def _adaptive_lasso_penalty(grade_counts: list[int]) -> Column:
    """Return a word's L1 penalty, which shrinks with its association to one side of any threshold.

    A word seen in a single example could only memorise that example, so its penalty is at least 1,
    the largest gradient that one example can contribute.
    """
    word_counts = [col("counts")[i] for i in range(len(grade_counts))]

    def smoothed_frequency(grades: slice) -> Column:
        # Smooth by one example so that rare words do not get extreme ratios.
        return sum(word_counts[grades]) / sum(grade_counts[grades]) + 1 / sum(
            grade_counts
        )

    ratios = (
        smoothed_frequency(slice(split, None)) / smoothed_frequency(slice(split))
        for split in range(1, len(grade_counts))
    )
    association = greatest(
        lit(_MIN_ASSOCIATION), *(F.abs(log(ratio)) for ratio in ratios)
    )
    return greatest(_L1 / association**2, (sum(word_counts) == 1).cast("double"))
