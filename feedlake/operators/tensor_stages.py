"""Batch inference stages for custom models that take and return NumPy arrays of any width.

`load_model` runs on the executors, once per Python worker, and the model is cached for later
tasks. This avoids serialising the weights with the query plan and reloading them for every file.
"""

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_repeat, coalesce, col, lit, when
from pyspark.sql.types import ArrayType, DoubleType, FloatType

from feedlake.functions.vectors import is_finite, assert_dimension
from feedlake.operators.text_stages import Stage
from feedlake.operators.vector_stages import with_named_scores

# Maps a batch of inputs to a matrix with one row per input.
TensorModel = Callable[[np.ndarray], np.ndarray]

BATCH_SIZE = 1_024


def embedding_stage(
    load_model: Callable[[], TensorModel], batch_size: int = BATCH_SIZE
) -> Stage:
    """Build a stage that adds an `embedding` of the full `text`, in the model's output dimension.

    The model receives an array of up to `batch_size` strings, with nulls passed as empty strings.
    """
    embed_udf = predict_batch_udf(
        _wrap_model_loader(np.float32, load_model),
        return_type=ArrayType(FloatType()),
        batch_size=batch_size,
    )
    return lambda casts: casts.withColumn(
        "embedding", embed_udf(coalesce("text", lit("")))
    )


def scoring_stage(
    load_model: Callable[[], TensorModel],
    width: int,
    score_names: Sequence[str],
    batch_size: int = BATCH_SIZE,
) -> Stage:
    """Build a stage that adds the model's `scores`, keyed by name, and the `top_score` name.

    The model receives a matrix of up to `batch_size` embeddings of dimension `width`. Both columns
    are null for a null or non-finite embedding; a dimension mismatch fails the job. Ties are broken
    by the order of `score_names`.
    """
    score_udf = predict_batch_udf(
        _wrap_model_loader(np.float64, load_model),
        return_type=ArrayType(DoubleType()),
        batch_size=batch_size,
        input_tensor_shapes=[[width]],
    )

    def stage(casts: DataFrame) -> DataFrame:
        is_scorable = is_finite(assert_dimension("embedding", width), width)
        # Tensors cannot hold nulls, so zero-fill invalid embeddings and discard their scores.
        zeros = array_repeat(lit(0).cast("float"), width)
        scores = score_udf(when(is_scorable, col("embedding")).otherwise(zeros))
        return with_named_scores(casts, score_names, when(is_scorable, scores))

    return stage


def _wrap_model_loader(
    dtype: type, load_model: Callable[[], TensorModel]
) -> Callable[[], TensorModel]:
    """Wrap the model in a one-argument function, since Spark passes one column per parameter."""

    def load() -> TensorModel:
        model = load_model()
        return lambda inputs: np.asarray(model(inputs), dtype)

    return load
