"""Product quantization: compress vectors to one byte per subvector using integer codebooks.

The nearest centroid is found by equal-average search (Guan and Kamel, 1992). By the Cauchy-Schwarz
inequality, two d-dimensional subvectors whose sums differ by g have a squared distance of at least
g**2 / d. Centroids are therefore evaluated in order of that gap until the bound prunes the rest.
All arithmetic uses integers, so the result does not depend on how the rows are partitioned.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc, forall, struct, when

from feedlake.functions.vectors import from_matrix, reinsert_nulls, to_matrix
from feedlake.llm.frames import left_join_lookup
from feedlake.llm.kernels import to_binary_array, flatten_bytes, with_kernel
from feedlake.sources.scratch import materialize

NUM_SUBVECTORS = 16
NUM_CENTROIDS = 64
NUM_ITERATIONS = 2
SCALE = 256

_MAX_CENTROIDS = 256


@dataclass(frozen=True)
class Codebooks:
    """Centroids in units of 1 / `scale`. `entries` has shape (subvector, centroid, component)."""

    entries: np.ndarray
    scale: int = SCALE

    @property
    def width(self) -> int:
        return self.entries.shape[0] * self.entries.shape[2]

    def parts_of(self, vectors: pa.Array) -> np.ndarray:
        """Quantize non-null vectors to floor(scale * x), with shape (subvector, row, component)."""
        num_parts, _, subvector_dim = self.entries.shape
        quantized = np.floor(to_matrix(vectors, self.width) * self.scale)
        if np.abs(quantized).max(initial=0) * self.width >= 2**30:
            raise OverflowError(
                "a component is too large for 64-bit distances; lower the scale"
            )
        return (
            quantized.astype(np.int64)
            .reshape(len(vectors), num_parts, subvector_dim)
            .swapaxes(0, 1)
        )

    def assign(self, subvectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return nearest-centroid indices and squared distances, with shape (subvector, row)."""
        indices, distances, _ = zip(*map(nearest_entries, subvectors, self.entries))
        return np.stack(indices), np.stack(distances)


def nearest_entries(
    points: np.ndarray, entries: np.ndarray
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return nearest-centroid indices, squared distances and the number of distances evaluated.

    Ties go to the lowest index. The search is vectorised across points: at each step, every active
    point evaluates the unvisited centroid whose component sum is closest to its own.
    """
    order = np.argsort(entries.sum(axis=1), kind="stable")
    entry_sums = entries.sum(axis=1)[order]
    point_sums = points.sum(axis=1)
    right = np.searchsorted(entry_sums, point_sums)
    left = right - 1
    best_idx = np.zeros(len(points), np.int64)
    min_distances = np.full(
        len(points), np.iinfo(np.int64).max // max(points.shape[1], 1)
    )
    active, num_evaluated = np.arange(len(points)), 0
    for _ in range(len(entries)):
        left_gap = point_sums - entry_sums.take(left, mode="clip")
        right_gap = entry_sums.take(right, mode="clip") - point_sums
        use_left = (right == len(entries)) | ((left >= 0) & (left_gap <= right_gap))
        gaps = np.where(use_left, left_gap, right_gap)
        positions = np.where(use_left, left, right)
        # A centroid whose lower bound equals the best distance may still tie with a lower index.
        can_improve = gaps**2 <= points.shape[1] * min_distances[active]
        if not can_improve.any():
            break
        active = active[can_improve]
        point_sums = point_sums[can_improve]
        candidates = order[positions[can_improve]]
        left = (left - use_left)[can_improve]
        right = (right + ~use_left)[can_improve]
        diffs = points[active] - entries[candidates]
        distances = np.einsum("ij,ij->i", diffs, diffs)
        current_min = min_distances[active]
        is_better = (distances < current_min) | (
            (distances == current_min) & (candidates < best_idx[active])
        )
        best_idx[active[is_better]], min_distances[active[is_better]] = (
            candidates[is_better],
            distances[is_better],
        )
        num_evaluated += len(candidates)
    return best_idx, min_distances, num_evaluated


def filter_finite_vectors(vectors: DataFrame) -> DataFrame:
    """Return the rows whose `embedding` is not null and contains no null, NaN or infinity."""
    is_finite = forall("embedding", lambda component: F.abs(component) < float("inf"))
    return vectors.filter(is_finite)


def train_codebooks(
    vectors: DataFrame,
    num_parts: int = NUM_SUBVECTORS,
    num_entries: int = NUM_CENTROIDS,
    rounds: int = NUM_ITERATIONS,
    scale: int = SCALE,
) -> Codebooks:
    """Train k-means codebooks on finite vectors of the most common width (the smallest if tied).

    Centroids are initialised from the subvectors of the rows with the smallest `vec_id`. Null ids
    sort last, ties are broken by vector, and rows are not deduplicated. Each iteration sets every
    centroid to the floored mean of its assigned subvectors; empty clusters are left unchanged.
    With fewer rows than `num_entries` there is one centroid per row, so empty input gives none.
    """
    if not 1 <= num_entries <= _MAX_CENTROIDS:
        raise ValueError(f"a codebook has from 1 to {_MAX_CENTROIDS} entries")
    valid_vectors = filter_finite_vectors(vectors.select("vec_id", "embedding"))
    width_counts = (
        valid_vectors.groupBy(F.size("embedding").alias("width"))
        .count()
        .filter("width > 0")
    )
    width, _ = width_counts.orderBy(desc("count"), "width").first() or (0, 0)
    if width % num_parts:
        raise ValueError(
            f"{width} components cannot be cut into {num_parts} equal parts"
        )
    codebooks = Codebooks(np.zeros((num_parts, 0, width // num_parts), np.int64), scale)
    if not width:
        return codebooks
    valid_vectors = valid_vectors.filter(F.size("embedding") == width)
    seed_rows = valid_vectors.orderBy(asc_nulls_last("vec_id"), "embedding").take(
        num_entries
    )
    initial_centroids = codebooks.parts_of(
        pa.array([row["embedding"] for row in seed_rows])
    )
    codebooks = replace(codebooks, entries=initial_centroids)
    for _ in range(rounds):
        codebooks = _update_centroids(valid_vectors.select("embedding"), codebooks)
    return codebooks


def with_codes(vectors: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Filter to finite vectors and add `code` (one byte per subvector) and its squared `error`.

    Both are null for a vector that is empty or does not match the codebook width. Rows are encoded
    independently, so duplicates are preserved. Components in the tens of thousands raise an
    exception because the squared error would overflow.
    """

    def encode_batch(embeddings: pa.Array) -> list:
        indices, distances = codebooks.assign(
            codebooks.parts_of(embeddings.drop_null())
        )
        offsets = np.arange(indices.shape[1] + 1) * len(indices)
        codes = to_binary_array(indices.T.astype(np.uint8).ravel(), offsets)
        return [
            reinsert_nulls(column, embeddings)
            for column in (codes, pa.array(distances.sum(axis=0)))
        ]

    size = F.size("embedding")
    valid_embedding = when((size == codebooks.width) & (size > 0), col("embedding"))
    return with_kernel(
        filter_finite_vectors(vectors),
        encode_batch,
        "code binary, error long",
        valid_embedding,
    )


def with_decoded(encoded: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Add `decoded`, the vector reconstructed from each `code`, or null if the code is null."""
    num_parts = len(codebooks.entries)

    def decode_batch(codes: pa.Array) -> list:
        indices = flatten_bytes(codes.drop_null())[0].reshape(-1, num_parts)
        centroids = codebooks.entries[np.arange(num_parts), indices]
        vectors = centroids.reshape(len(indices), codebooks.width) / codebooks.scale
        return [reinsert_nulls(from_matrix(vectors), codes)]

    return with_kernel(encoded, decode_batch, "decoded array<double>", col("code"))


def with_label_error(encoded: DataFrame) -> DataFrame:
    """Add `label_error`, the sum of `error` per `label`. Null labels form a single group."""
    materialized = materialize(encoded, "vector-codes")
    label_key = struct("label")
    totals = materialized.groupBy(label_key.alias("key")).agg(
        F.sum("error").alias("total")
    )
    row = col("row").withField("label_error", col("total"))
    return (
        left_join_lookup(materialized, label_key, totals)
        .select(row.alias("row"))
        .select("row.*")
    )


def _update_centroids(embeddings: DataFrame, codebooks: Codebooks) -> Codebooks:
    """Run one k-means iteration. Each task emits at most one sum and count per codebook cell."""
    shape = codebooks.entries.shape

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((2, codebooks.entries.size), np.int64)
        cell_ids = np.arange(len(sums)).reshape(shape)
        for batch in batches:
            subvectors = codebooks.parts_of(batch["embedding"])
            cells = cell_ids[
                np.arange(len(subvectors))[:, None], codebooks.assign(subvectors)[0]
            ].ravel()
            np.add.at(sums, cells, subvectors.ravel())
            np.add.at(counts, cells, 1)
        nonempty = np.flatnonzero(counts)
        yield pa.record_batch(
            {"cell": nonempty, "total": sums[nonempty], "members": counts[nonempty]}
        )

    partial_sums = embeddings.mapInArrow(
        aggregate_partition, "cell long, total long, members long"
    )
    aggregated = partial_sums.groupBy("cell").sum("total", "members").toArrow()
    cells, totals, cluster_sizes = (column.to_numpy() for column in aggregated.columns)
    centroids = codebooks.entries.flatten()
    centroids[cells] = totals // cluster_sizes
    return replace(codebooks, entries=centroids.reshape(shape))
