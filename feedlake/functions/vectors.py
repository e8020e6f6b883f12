"""Column expressions for embeddings, and conversions between Arrow lists and NumPy matrices.

Matrix-vector products and histograms run as Arrow UDFs: Spark interprets higher-order array
functions element by element, which is several times slower for both.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_max,
    array_min,
    array_size,
    arrow_udf,
    coalesce,
    col,
    format_string,
    isnotnull,
    lit,
    raise_error,
    when,
)

# Dimension of the warehouse's embeddings. Models define their own dimension.
EMBEDDING_DIM = 16
# Cosine similarities within this tolerance differ only by rounding and count as a tie.
ROUNDING_ERROR = 1e-14

_CELLS_PER_BLOCK = 2**21


def assert_dimension(vector: str, dim: int | None) -> Column:
    """Return the vector column, failing the job if a non-null vector's size is not `dim` (if set)."""
    if dim is None:
        return col(vector)
    size = array_size(vector)
    message = format_string(
        f"an embedding of width %d meets a model of width {dim}", size
    )
    return when(size != dim, raise_error(message)).otherwise(col(vector))


def is_valid_vector(vector: Column | str, dim: int | None = EMBEDDING_DIM) -> Column:
    """Return whether the vector passes `is_finite` and is non-zero. Never null."""
    return is_finite(vector, dim) & (
        (array_min(vector) != 0) | (array_max(vector) != 0)
    )


def is_finite(vector: Column | str, dim: int | None = EMBEDDING_DIM) -> Column:
    """Return whether all elements are finite and the size is `dim` (if set). Never null."""
    infinity = lit(float("inf")).cast("float")
    min_value = array_min(vector)
    max_value = array_max(vector)
    # NaN sorts above infinity. With no match, `array_contains` returns null if an element is null.
    finite = (
        (min_value > -infinity)
        & (max_value < infinity)
        & ~array_contains(vector, infinity)
    )
    return coalesce(
        finite if dim is None else (F.size(vector) == dim) & finite, lit(False)
    )


def linear_scores(
    vector: Column | str, weights: np.ndarray, biases: np.ndarray
) -> Column:
    """Compute `weights @ vector + biases` in double precision.

    The vector must be valid or null; a null vector gives null.
    """

    @arrow_udf("array<double>")
    def score(vectors: pa.Array) -> pa.Array:
        points = to_matrix(vectors.drop_null(), weights.shape[1])
        # Unlike a BLAS product, einsum sums in a fixed order, so identical scorers tie exactly.
        scores = np.einsum("ij,kj->ik", points, weights) + biases
        return reinsert_nulls(from_matrix(scores), vectors)

    empty_scores = when(isnotnull(vector), array().cast("array<double>"))
    return score(vector) if len(biases) else empty_scores


def nearest_by_cosine(
    vector: Column | str, codes: np.ndarray, centroids: np.ndarray
) -> Column:
    """Return a struct of the nearest centroid's `code` and `similarity`; ties go to the first.

    The vector must be valid or null. The struct is null for a null vector or empty `centroids`.
    """
    result_type = "struct<code: bigint, similarity: double>"

    @arrow_udf(result_type)
    def find_nearest(vectors: pa.Array) -> pa.Array:
        indices, similarities = find_nearest_centroids(
            to_matrix(vectors.drop_null(), centroids.shape[1]), centroids
        )
        fields = [codes[indices], similarities]
        return reinsert_nulls(
            pa.StructArray.from_arrays(fields, ["code", "similarity"]), vectors
        )

    return find_nearest(vector) if len(codes) else lit(None).cast(result_type)


def find_nearest_centroids(
    points: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's nearest centroid index and cosine similarity; ties go to the first."""
    indices = np.zeros(len(points), np.intp)
    unit_centroids = normalise_rows(centroids).T
    for block in row_blocks(len(points), len(centroids)):
        similarities = normalise_rows(points[block]) @ unit_centroids
        indices[block] = (
            similarities >= similarities.max(axis=1, keepdims=True) - ROUNDING_ERROR
        ).argmax(axis=1)
    nearest = centroids[indices]
    norm_products = np.sqrt(np.vecdot(points, points) * np.vecdot(nearest, nearest))
    return indices, np.vecdot(points, nearest) / norm_products


def row_blocks(num_rows: int, num_cols: int) -> Iterator[slice]:
    """Yield row slices that split a matrix into blocks of a few megabytes to bound memory use."""
    block_size = max(_CELLS_PER_BLOCK // num_cols, 1)
    return (
        slice(start, start + block_size) for start in range(0, num_rows, block_size)
    )


def histogram(bin_indices: Column | str, num_bins: int) -> Column:
    """Count each bin index in a non-null array, returning a vector of `num_bins` floats."""

    @arrow_udf("array<float>")
    def count_bins(lists: pa.Array) -> pa.Array:
        flat_indices = (
            list_parent_indices(lists) * num_bins + lists.flatten().to_numpy()
        )
        counts = np.bincount(flat_indices, minlength=len(lists) * num_bins)
        return from_matrix(counts.reshape(-1, num_bins).astype(np.float32))

    return count_bins(bin_indices)


def list_parent_indices(lists: pa.Array) -> np.ndarray:
    """Return the parent row index of every element in a column of non-null lists."""
    return np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy())


def to_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int = 0) -> np.ndarray:
    """Convert equal-length, non-null lists to a float64 matrix, with `dim` columns if empty."""
    values = pc.list_flatten(vectors).to_numpy()
    return values.astype(np.float64).reshape(len(vectors), -1 if len(vectors) else dim)


def from_matrix(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def normalise_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalise each row; zero rows stay zero."""
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)


def reinsert_nulls(results: pa.Array, inputs: pa.Array) -> pa.Array:
    """Align the results for non-null inputs with `inputs`, inserting null for each null input."""
    valid_mask = inputs.is_valid().to_numpy(zero_copy_only=False)
    return results.take(pa.array(valid_mask.cumsum() - 1, mask=~valid_mask))
