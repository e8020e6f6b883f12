"""A hierarchical k-means tree of cells over unit vectors, with data-dependent depth.

An oversized cell is split using a few centroids fitted to a bounded sample of its members. Cells
are large, so the tree is small enough to ship in the task closure and vectors are assigned to
cells without a shuffle.
"""

import itertools
import math
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from feedlake.functions.vectors import to_matrix, normalise_rows
from feedlake.learning.clustering import block_slices, nearest
from feedlake.learning.matrices import sum_by_row
from feedlake.operators.joins import join_dimension
from feedlake.sources.scratch import materialize

# Approximate number of rows sampled from a cell to fit its centroids.
SAMPLE_ROWS = 20_000

_FAN_OUT = 64
_TRAINING_PASSES = 2
_ROOT_CELL = 0

CogroupFunction = Callable[[pa.Table, pa.Table], pa.Table]


class CellBatches:
    """Rows split into bounded-size batches per `cell`, for cogrouping with that cell's members."""

    def __init__(self, rows: DataFrame, max_rows: int):
        num_batches = ceil(count("*") / max_rows).cast("int")
        counts = rows.groupBy("cell").agg(num_batches.alias("parties"))
        self._counts = materialize(counts, "parties")
        batch_id = pmod(F.hash(*rows.columns), col("parties"))
        self._rows = (
            join_dimension(rows, self._counts, "cell")
            .withColumn("party", batch_id)
            .drop("parties")
        )

    def meet(
        self, members: DataFrame, func: CogroupFunction, schema: str, num_tasks: int
    ) -> DataFrame:
        """Apply `func` to each batch cogrouped with its cell's `members`, which may be empty."""
        batch_id = explode(sequence(lit(0), col("parties") - 1))
        replicated = (
            join_dimension(members, self._counts, "cell")
            .withColumn("party", batch_id)
            .drop("parties")
        )
        group_keys = ("cell", "party")
        batches, members = (
            df.repartition(num_tasks, *group_keys).groupBy(*group_keys)
            for df in (self._rows, replicated)
        )
        return batches.cogroup(members).applyInArrow(func, schema)


class Split:
    """A Voronoi partition of the vector space, with one region for each of the `centres`."""

    def __init__(self, centres: np.ndarray):
        self.centres = centres
        # Use the first centroid as the origin to preserve precision for near-identical vectors.
        self._origin = centres[0]
        self._offsets = centres - centres[0]

    @classmethod
    def fit(cls, sample: np.ndarray, num_regions: int) -> "Split":
        """Fit up to `num_regions` centroids by k-means, seeded with the sample's first points."""
        split = cls(sample[:num_regions])
        for _ in range(_TRAINING_PASSES):
            sizes = np.bincount(labels := split.nearest(sample))
            split = cls(
                sum_by_row(labels, sample, len(sizes))[sizes > 0]
                / sizes[sizes > 0, None]
            )
        return split

    def nearest(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the region containing each point."""
        return nearest(points - self._origin, self._offsets)

    def within(self, points: np.ndarray, radius: np.ndarray | None) -> np.ndarray:
        """Return a mask per region of the points inside it or within `radius` of its boundary."""
        if radius is None:
            return np.arange(len(self.centres))[:, None] == self.nearest(points)
        mask = np.empty((len(self.centres), len(points)), bool)
        half_norms = (self._offsets**2).sum(axis=1) / 2
        for block in block_slices(len(points), len(self.centres)):
            scores = (points[block] - self._origin) @ self._offsets.T - half_norms
            margins = radius[block, None] * self._separations[scores.argmax(axis=1)]
            mask[:, block] = (scores.max(axis=1, keepdims=True) - scores <= margins).T
        return mask

    @cached_property
    def _separations(self) -> np.ndarray:
        return np.linalg.norm(self._offsets[:, None] - self._offsets, axis=2)


@dataclass(frozen=True)
class CellTree:
    """A k-means tree that maps each non-leaf cell to its first child's ID and its split."""

    splits: Mapping[int, tuple[int, Split]]

    @classmethod
    def grow(cls, vectors: DataFrame, max_cell_rows: int) -> "CellTree":
        """Split cells until none has more than `max_cell_rows` rows.

        Any group of identical vectors must be smaller than that limit.
        """
        splits = {}
        for depth in itertools.count():
            assigned = (tree := cls(dict(splits))).with_cell(vectors)
            oversized = (
                assigned.groupBy("cell").count().filter(col("count") > max_cell_rows)
            )
            if (oversized := materialize(oversized, "cell-sizes")).isEmpty():
                return tree
            fitted = _fit_child_centroids(
                join_dimension(assigned, oversized, "cell"), max_cell_rows, depth
            )
            for cell, centroids in sorted(fitted.collect()):
                splits[cell] = 1 + _FAN_OUT * len(splits), Split(np.array(centroids))

    def with_cell(self, vectors: DataFrame) -> DataFrame:
        """Add a `cell` column with the leaf that contains each `embedding`."""
        return (
            self.leaves_within(vectors, None)
            if self.splits
            else _assign_root_cell(vectors)
        )

    def leaves_within(self, queries: DataFrame, radius_col: str | None) -> DataFrame:
        """Return a row per query and leaf `cell` whose boundaries are all within `radius_col`."""

        def assign_leaves(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                radii = batch[radius_col].to_numpy() if radius_col else None
                leaves = dict(self._walk(to_unit_vectors(batch), radii))
                cells = np.repeat(list(leaves), list(map(len, leaves.values())))
                probes = batch.take(np.concatenate(list(leaves.values())))
                yield pa.record_batch(
                    [*probes.columns, cells], [*probes.schema.names, "cell"]
                )

        return queries.mapInArrow(
            assign_leaves, _assign_root_cell(queries).schema.toNullable()
        )

    def _walk(self, points: np.ndarray, radii: np.ndarray | None) -> Iterator[tuple]:
        """Traverse the tree, yielding each leaf reached and the indices of its points."""
        stack = [(_ROOT_CELL, np.arange(len(points)))]
        while stack:
            cell, indices = stack.pop()
            if cell not in self.splits:
                yield cell, indices
                continue
            first_child, split = self.splits[cell]
            masks = split.within(
                points[indices], None if radii is None else radii[indices]
            )
            stack += [
                (child, indices[mask])
                for child, mask in enumerate(masks, first_child)
                if mask.any()
            ]


def to_unit_vectors(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return normalise_rows(to_matrix(rows["embedding"]))


def _assign_root_cell(rows: DataFrame) -> DataFrame:
    return rows.withColumn("cell", lit(_ROOT_CELL).cast("bigint"))


def _fit_child_centroids(
    oversized_cells: DataFrame, max_cell_rows: int, depth: int
) -> DataFrame:
    """Fit enough centroids per cell to leave its children about half full."""

    def fit(sample: pa.Table) -> pa.Table:
        num_regions = min(
            math.ceil(2 * sample["count"][0].as_py() / max_cell_rows), _FAN_OUT
        )
        split = Split.fit(to_unit_vectors(sample.sort_by("draw")), num_regions)
        return pa.table(
            {"cell": sample["cell"][:1], "centres": [split.centres.tolist()]}
        )

    hashed = oversized_cells.withColumn("draw", xxhash64("hash", lit(depth))).drop(
        "hash"
    )
    sample = hashed.filter((col("draw") / 2.0**64 + 0.5) * col("count") <= SAMPLE_ROWS)
    return sample.groupBy("cell").applyInArrow(
        fit, "cell bigint, centres array<array<double>>"
    )
