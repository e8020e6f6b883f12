"""K-means clustering of L2-normalised embeddings.

Initial centroids are sampled from all rows with k-means|| (Bahmani et al., 2012). Sampling uses a
hash of the cast rather than row position, so the same casts give the same clusters regardless of
file layout and partitioning.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    lit,
    log,
    try_divide,
    xxhash64,
)

from feedlake.functions.vectors import (
    EMBEDDING_DIM,
    from_matrix,
    to_matrix,
    normalise_rows,
)
from feedlake.learning.matrices import sum_by_row, sum_over_batches

NUM_TOPICS = 60
_SEEDING_PASSES = 4
_CANDIDATES_PER_CENTROID = 4
_MAX_PASSES = 1_000
_SEED_TRIALS = 8
_MIN_GAIN = 0.005
_ROUNDING_ERROR = 1e-9
_CELLS_PER_BLOCK = 1 << 18


def fit_topics(
    embeddings: DataFrame, path: str, k: int = NUM_TOPICS, max_passes: int = _MAX_PASSES
) -> None:
    """Cluster all valid `embeddings` and save the `centre` and `mean` of each `cluster_id`.

    `centre` is the centroid used for assignment; `mean` is the mean of the assigned casts. Training
    converges when another centroid update would improve inertia by less than 0.5%. Raises
    `RuntimeError` if that takes more than `max_passes`.
    """
    centroids, means = _run_kmeans(
        embeddings, _init_centroids(embeddings, k), max_passes
    )
    columns = [
        np.arange(len(centroids), dtype=np.int32),
        from_matrix(centroids),
        from_matrix(means),
    ]
    model = pa.table(columns, ["cluster_id", "centre", "mean"])
    embeddings.sparkSession.createDataFrame(model).coalesce(1).write.parquet(path)


def assign_topics(embeddings: DataFrame, path: str) -> DataFrame:
    """Return each cast's `cluster_id` and `distance` to its mean, using the model at `path`."""
    centroids, means = _load_model(embeddings.sparkSession, path)

    @arrow_udf("struct<cluster_id: int, distance: double>")
    def assign_cluster(vectors: pa.Array) -> pa.Array:
        points = normalise_rows(to_matrix(vectors))
        cluster = nearest(points, centroids)
        distance = np.linalg.norm(points - means[cluster], axis=1)
        return pa.StructArray.from_arrays(
            [cluster, distance], ["cluster_id", "distance"]
        )

    return embeddings.select("hash", assign_cluster("embedding").alias("topic")).select(
        "hash", "topic.*"
    )


def compute_cluster_means(
    embeddings: DataFrame, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute each cluster's mean and size in one pass. Empty clusters keep their centroid."""

    def compute_sums_and_sizes(batch: pa.RecordBatch) -> np.ndarray:
        points = normalise_rows(to_matrix(batch["embedding"]))
        augmented = np.column_stack([points, np.ones(len(points))])
        return sum_by_row(nearest(points, centroids), augmented, len(centroids))

    shape = (len(centroids), centroids.shape[1] + 1)
    totals = sum_over_batches(
        embeddings.select("embedding"), shape, compute_sums_and_sizes
    )
    sums, sizes = totals[:, :-1], totals[:, -1:]
    return np.where(sizes > 0, sums / np.maximum(sizes, 1), centroids), sizes.ravel()


def nearest(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest centroid by Euclidean distance."""
    half_norms = (centroids**2).sum(axis=1) / 2
    labels = [
        (points[block].astype(centroids.dtype) @ centroids.T - half_norms).argmax(
            axis=1
        )
        for block in block_slices(len(points), len(centroids))
    ]
    return np.concatenate(labels).astype(np.int32)


def block_slices(num_rows: int, num_cols: int) -> list[slice]:
    """Return row slices that split a `num_rows` by `num_cols` product into bounded-size blocks."""
    step = max(1, _CELLS_PER_BLOCK // num_cols)
    return [slice(start, start + step) for start in range(0, num_rows, step)]


def _run_kmeans(
    embeddings: DataFrame, centroids: np.ndarray, max_passes: int
) -> tuple[np.ndarray, np.ndarray]:
    if not len(centroids):
        return centroids, centroids
    for _ in range(max_passes):
        means, sizes = compute_cluster_means(embeddings, centroids)
        inertia = sizes @ (1 - (means**2).sum(axis=1))
        gain = sizes @ ((means - centroids) ** 2).sum(axis=1)
        if gain <= _MIN_GAIN * inertia + _ROUNDING_ERROR * sizes.sum():
            return centroids, means
        centroids = means
    raise RuntimeError(f"the centres still move after {max_passes} passes")


def _init_centroids(embeddings: DataFrame, k: int) -> np.ndarray:
    """Choose up to `k` initial centroids from sampled candidates weighted by cluster size."""
    candidates = np.empty((0, EMBEDDING_DIM))
    for _ in range(_SEEDING_PASSES):
        sample = _sample_by_distance(
            embeddings, candidates, k * _CANDIDATES_PER_CENTROID
        )
        candidates = np.vstack([candidates, sample])
    return (
        _kmeans_plus_plus(*compute_cluster_means(embeddings, candidates), k)
        if len(candidates)
        else candidates
    )


def _sample_by_distance(
    embeddings: DataFrame, candidates: np.ndarray, n: int
) -> np.ndarray:
    """Sample up to `n` unit vectors, weighted by squared distance to the nearest candidate."""

    @arrow_udf("double")
    def compute_sq_distance(vectors: pa.Array) -> pa.Array:
        points = normalise_rows(to_matrix(vectors))
        return pa.array(
            ((points - candidates[nearest(points, candidates)]) ** 2).sum(axis=1)
        )

    weight = compute_sq_distance("embedding") if len(candidates) else lit(1)
    # Taking the smallest exponentially distributed keys is weighted sampling without replacement.
    uniform = xxhash64("hash", lit(len(candidates))) / 2.0**64 + 0.5
    keyed = embeddings.withColumn("arrival", try_divide(-log(uniform), weight))
    sample = (
        keyed.orderBy(asc_nulls_last("arrival"), "hash").limit(n).select("embedding")
    )
    return normalise_rows(to_matrix(sample.toArrow()["embedding"], EMBEDDING_DIM))


def _kmeans_plus_plus(points: np.ndarray, weights: np.ndarray, k: int) -> np.ndarray:
    """Select up to `k` distinct seeds with greedy k-means++ (Arthur and Vassilvitskii, 2007)."""
    rng = np.random.default_rng(0)
    # The squared distance to the nearest seed is at most 4 within the unit ball.
    seed_indices = []
    sq_distances = np.full(len(points), 4.0)
    while len(seed_indices) < k and sq_distances @ weights > _ROUNDING_ERROR:
        trials = rng.choice(
            len(points),
            _SEED_TRIALS,
            p=sq_distances * weights / (sq_distances @ weights),
        )
        trial_sq_distances = np.minimum(
            sq_distances, ((points[trials, None] - points) ** 2).sum(axis=2)
        )
        best = (trial_sq_distances @ weights).argmin()
        seed_indices.append(trials[best])
        sq_distances = trial_sq_distances[best]
    return points[seed_indices]


def _load_model(spark: SparkSession, path: str) -> tuple[np.ndarray, np.ndarray]:
    model = spark.read.parquet(path).toArrow().sort_by("cluster_id")
    return to_matrix(model["centre"]), to_matrix(model["mean"])
