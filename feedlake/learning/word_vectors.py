"""Dense text embeddings trained on the casts alone, using correspondence analysis.

Words get similar vectors if they co-occur in casts, which separates topics within a language, and
if they co-occur in channels, which links a topic across languages. A text's vector is the sum of
its word vectors, so two texts can be similar without sharing a word.

The leading components of each matrix are found by subspace iteration (Halko, Martinsson and Tropp,
2011). Every word has a row in a distributed table. A pass over the casts is one scan of their
`WordBags`; a pass over the channels, whose bags are too large for a row, takes two joins.
"""

import itertools
import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_repeat,
    arrow_udf,
    coalesce,
    col,
    concat,
    explode,
    lit,
    transform,
    xxhash64,
)

from feedlake.functions.text import tokens
from feedlake.functions.vectors import from_matrix, to_matrix, normalise_rows
from feedlake.learning.matrices import sum_over_batches
from feedlake.learning.word_bags import WordBags, vector_sum
from feedlake.operators.joins import join_dimension, repeated_join, salted_join
from feedlake.operators.ranking import deduplicate
from feedlake.sources.scratch import materialize

log = logging.getLogger(__name__)

CAST_DIMENSIONS = 48
CHANNEL_DIMENSIONS = 16
# Convergence threshold for the relative change in the sum of singular values between passes.
TOLERANCE = 0.02

# Added to every word's count to dampen chance co-occurrences of rare words.
_PRIOR_COUNT = 5
_MAX_PASSES = 200
# Components with a singular value below this are treated as rounding error.
_MIN_COMPONENT_STRENGTH = 1e-6

# Maps one (`word`, `vector`) table to another by projecting from words to bags and back.
LinearOperator = Callable[[DataFrame], DataFrame]


def fit_word_vectors(
    casts: DataFrame,
    path: str,
    tolerance: float = TOLERANCE,
    max_passes: int = _MAX_PASSES,
) -> None:
    """Train on all casts and write a `vector` for each hashed `word` to `path`.

    Iterates until convergence within `tolerance`; raises RuntimeError if `max_passes` is not enough.
    """
    decompose = partial(
        _run_subspace_iteration, tolerance=tolerance, max_passes=max_passes
    )
    bags = deduplicate(casts, "hash", "root_parent_url", _hashed_words())
    bags = materialize(
        bags.withColumn("bag", xxhash64("hash")).drop("hash"), "word-bags"
    )
    occurrences = bags.select(
        col("root_parent_url").alias("bag"), explode("words").alias("word")
    )
    counts = materialize(occurrences.groupBy("bag", "word").count(), "word-counts")
    words = _build_vocabulary(counts)
    cast_vectors = decompose(
        words, _build_cast_operator(bags, words), CAST_DIMENSIONS, emphasis=0
    )
    words = _build_vocabulary(channel_counts := counts.dropna())
    with _build_channel_operator(channel_counts, words) as channel_operator:
        channel_vectors = decompose(
            words, channel_operator, CHANNEL_DIMENSIONS, emphasis=0.5
        )
    joined = cast_vectors.join(
        channel_vectors.toDF("word", "by_channel"), "word", "left"
    )
    channel_vectors = coalesce("by_channel", array_repeat(lit(0.0), CHANNEL_DIMENSIONS))
    vector = concat("vector", channel_vectors).cast("array<float>")
    joined.select("word", vector.alias("vector")).write.parquet(path)


def embed_texts(casts: DataFrame, path: str) -> DataFrame:
    """Return `num_known_words` and a unit-length `embedding` per `hash`; zeros if no word is known."""

    @arrow_udf("array<float>")
    def normalise_embedding(sums: pa.Array) -> pa.Array:
        parts = [
            normalise_rows(part)
            for part in np.hsplit(to_matrix(sums), [CAST_DIMENSIONS])
        ]
        return from_matrix(normalise_rows(np.hstack(parts)).astype(np.float32))

    model = casts.sparkSession.read.parquet(path)
    bags = deduplicate(casts, "hash", _hashed_words()).withColumnRenamed("hash", "bag")
    sums = WordBags(bags, model.count(), CAST_DIMENSIONS + CHANNEL_DIMENSIONS).sums(
        model
    )
    embedding = normalise_embedding("vector").alias("embedding")
    return sums.select(col("bag").alias("hash"), "num_known_words", embedding)


def _hashed_words() -> Column:
    hashed = transform(tokens("text"), lambda word: xxhash64(word))
    return array_distinct(hashed).alias("words")


def _run_subspace_iteration(
    words: DataFrame,
    one_pass: LinearOperator,
    width: int,
    emphasis: float,
    tolerance: float,
    max_passes: int,
) -> DataFrame:
    """Return each `word` with its `vector` in the operator's leading `width` components.

    Each component is scaled by its singular value to the power of `emphasis`.
    """
    init_exprs = ", ".join(f"xxhash64(word, {i}) / {2.0**63}" for i in range(width))
    vectors = words.selectExpr("*", f"array({init_exprs}) AS vector")
    to_basis, projection, singular_values = _compute_orthonormal_transform(
        vectors, width
    )
    for num_passes in itertools.count(1):
        previous_sum = singular_values.sum() if num_passes > 1 else 0
        # Deflate the dominant component, which only captures word frequency.
        deflated = _matrix_multiply(
            np.vstack([to_basis, -projection @ to_basis]), _append_commonness()
        )
        vectors = materialize(
            one_pass(vectors).withColumn("vector", deflated), "word-vectors"
        )
        to_basis, projection, singular_values = _compute_orthonormal_transform(
            vectors, width
        )
        if (
            abs(singular_values.sum() - previous_sum)
            <= tolerance * singular_values.sum() + _MIN_COMPONENT_STRENGTH
        ):
            break
        if num_passes == max_passes:
            raise RuntimeError(
                f"the word vectors have not converged in {max_passes} passes"
            )
    log.info("%d directions converged in %d passes", width, num_passes)
    return vectors.select(
        "word",
        _matrix_multiply(to_basis * singular_values**emphasis, _scale_vector()).alias(
            "vector"
        ),
    )


def _build_vocabulary(counts: DataFrame) -> DataFrame:
    """Return each `word` with its `scale` factor and scaled frequency, `commonness`."""
    total = counts.agg(F.sum("count")).first()[0] or 1
    scale = (F.sum("count") + _PRIOR_COUNT) ** -0.5
    scaled_frequency = F.sum("count") * scale / total**0.5
    words = counts.groupBy("word").agg(
        scale.alias("scale"), scaled_frequency.alias("commonness")
    )
    return materialize(words, "words")


def _build_cast_operator(bags: DataFrame, words: DataFrame) -> LinearOperator:
    """Build the operator that weights occurrences by `scale` / sqrt(bag size) in both directions."""
    word_bags = WordBags(bags.select("bag", "words"), words.count(), CAST_DIMENSIONS)

    def apply_operator(vectors: DataFrame) -> DataFrame:
        product = word_bags.summed_means(
            vectors.select("word", _scale_vector().alias("vector"))
        )
        return product.join(words, "word").withColumn("vector", _scale_vector())

    return apply_operator


@contextmanager
def _build_channel_operator(
    counts: DataFrame, words: DataFrame
) -> Iterator[LinearOperator]:
    """Yield the operator for a (`bag`, `word`, `count`) table, normalised by both marginals."""
    sizes = counts.groupBy("bag").agg(F.sum("count").alias("size"))
    with_sizes = salted_join(join_dimension(counts, words, "word"), sizes, "bag")
    entries = with_sizes.selectExpr(
        "bag", "word", "count * scale / sqrt(size) AS weight"
    )
    entries = materialize(entries, "word-weights")
    weighted_sum = vector_sum(CHANNEL_DIMENSIONS, "weight")

    def apply_operator(vectors: DataFrame) -> DataFrame:
        bags = (
            join_on_word(vectors.select("word", "vector"))
            .groupBy("bag")
            .agg(weighted_sum)
        )
        return join_on_bag(bags).groupBy("word").agg(weighted_sum).join(words, "word")

    with repeated_join(entries, "word") as join_on_word, repeated_join(
        entries, "bag"
    ) as join_on_bag:
        yield apply_operator


def _scale_vector() -> Column:
    return transform("vector", lambda value: value * col("scale"))


def _append_commonness() -> Column:
    return array_append("vector", col("commonness")).alias("vector")


def _compute_orthonormal_transform(
    vectors: DataFrame, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the matrix that orthonormalises the vectors' columns, largest singular value first.

    Also returns the columns' dot products with `commonness`, and the singular values.
    """

    def compute_gram(batch: pa.RecordBatch) -> np.ndarray:
        matrix = to_matrix(batch["vector"], width + 1)
        return matrix.T @ matrix

    gram = sum_over_batches(
        vectors.select(_append_commonness()), (width + 1, width + 1), compute_gram
    )
    eigenvectors, eigenvalues, _ = np.linalg.svd(gram[:width, :width])
    singular_values = np.sqrt(eigenvalues)
    is_significant = singular_values > _MIN_COMPONENT_STRENGTH * max(
        singular_values[0], 1
    )
    return (
        eigenvectors * is_significant / np.where(is_significant, singular_values, 1),
        gram[width, :width],
        singular_values,
    )


def _matrix_multiply(matrix: np.ndarray, vector: Column) -> Column:
    @arrow_udf("array<double>")
    def multiply(vectors: pa.Array) -> pa.Array:
        return from_matrix(to_matrix(vectors, len(matrix)) @ matrix)

    return multiply(vector)
