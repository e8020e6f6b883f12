"""Exact nearest-centre search by cosine similarity, for centre tables too large to broadcast.

The centres stay in a DataFrame, partitioned into cells around a few pivots. Each vector first
probes its home cell, the cell of its nearest pivot. It then probes only the cells that survive
pruning by two lower bounds on the angle: one from the cell's radius, and one from the hyperplane
bisecting the two pivots. Pruning affects the number of comparisons, never the result.
"""

import json
import math
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    arrow_udf,
    col,
    collect_list,
    explode,
    from_json,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from feedlake.functions.vectors import (
    ROUNDING_ERROR,
    find_nearest_centroids,
    nearest_by_cosine,
    row_blocks,
    to_matrix,
    normalise_rows,
)
from feedlake.sources.scratch import materialize

# Pivots are serialized with the query plan, so cap both their count and their total elements.
_MAX_PIVOTS = 4_096
_MAX_PIVOT_NUMBERS = 2**21
_PIVOTS_PER_ROOT = 2
# Numerical precision of an angle computed from a cosine near 1.
_ANGLE_ERROR = 1e-6


@dataclass(frozen=True)
class CentreTable:
    """Rows of `code`, `weights` and `cell`, with each cell's pivot, radius and number of centres.

    A task compares at most about `block_rows` vectors with as many centres at a time.
    """

    centres: DataFrame
    pivots: np.ndarray
    radii: np.ndarray
    sizes: np.ndarray
    block_rows: int

    @classmethod
    def build(cls, centres: DataFrame, dim: int, block_rows: int = 4_096) -> Self:
        """Build the table from a non-empty DataFrame of `code` and `weights`.

        Each `weights` vector must have `dim` finite values, not all zero.
        """
        target_pivots = _PIVOTS_PER_ROOT * math.isqrt(centres.count())
        num_pivots = min(target_pivots, _MAX_PIVOTS, max(_MAX_PIVOT_NUMBERS // dim, 1))
        sampled = (
            centres.orderBy(xxhash64("code")).limit(num_pivots).toArrow()["weights"]
        )
        pivots = normalise_rows(to_matrix(sampled))
        nearest_pivot = nearest_by_cosine("weights", np.arange(len(pivots)), pivots)
        assigned = centres.select(
            "code", "weights", nearest_pivot["code"], nearest_pivot["similarity"]
        )
        assigned = materialize(
            assigned.toDF("code", "weights", "cell", "cosine"), "centre-cells"
        )
        min_cosines = np.ones(len(pivots))
        sizes = np.zeros(len(pivots), np.int64)
        cell_stats = assigned.groupBy("cell").agg(F.min("cosine"), F.count("*"))
        for cell, cosine, size in cell_stats.collect():
            min_cosines[cell], sizes[cell] = cosine, size
        return cls(
            assigned.drop("cosine"), pivots, _angles(min_cosines), sizes, block_rows
        )

    def with_nearest(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the nearest centre to `embedding` as `output_col`, matching `nearest_by_cosine`.

        Each `embedding` must be a valid vector or null.
        """
        df = materialize(
            df.withColumn("_row", monotonically_increasing_id()), "to-assign"
        )
        nonempty_cells = np.flatnonzero(self.sizes)
        home_cell = nearest_by_cosine(
            "embedding", nonempty_cells, self.pivots[nonempty_cells]
        )["code"].alias("home")
        vectors = df.select("_row", "embedding").dropna().select("*", home_cell)
        home_matches = self._best(self._visit(vectors, array("home")))
        home_matches = materialize(home_matches, "nearest-at-home")
        other_matches = self._visit(
            vectors.join(home_matches, "_row"), self._cells_left()
        )
        best_matches = self._best(home_matches.union(other_matches))
        nearest = best_matches.select(
            "_row", struct("code", "similarity").alias(output_col)
        )
        return df.join(nearest, "_row", "left").drop("_row")

    def _cells_left(self) -> Column:
        pivots = self.pivots
        radii = self.radii
        is_nonempty = self.sizes > 0

        @arrow_udf("array<long>")
        def find_remaining_cells(
            vectors: pa.Array, home_cells: pa.Array, similarities: pa.Array
        ) -> pa.Array:
            points = normalise_rows(to_matrix(vectors))
            candidate_cells = []
            for block in row_blocks(len(points), len(pivots)):
                block_home_cells = home_cells[block].to_numpy()
                best_cosines = similarities[block].to_numpy()
                is_candidate = (
                    find_candidate_cells(
                        points[block], block_home_cells, best_cosines, pivots, radii
                    )
                    & is_nonempty
                )
                candidate_cells += map(np.flatnonzero, is_candidate)
            return pa.array(candidate_cells, pa.list_(pa.int64()))

        return find_remaining_cells("embedding", "home", "similarity")

    def _visit(self, vectors: DataFrame, cells: Column) -> DataFrame:
        """For each `_row`, return the nearest centre in each block of centres in its `cells`.

        Both the query vectors and the centres of a cell are split into blocks, so a cell that is
        skewed on either side is still spread over many tasks.
        """
        probes = materialize(
            vectors.select("_row", "embedding", cells.alias("cell")), "visits"
        )
        probes = probes.withColumn("cell", explode("cell"))
        probe_counts = np.zeros(len(self.pivots), np.int64)
        for cell, count in probes.groupBy("cell").count().collect():
            probe_counts[cell] = count
        num_vector_blocks, num_centre_blocks = (
            self._blocks_of(sizes) for sizes in (probe_counts, self.sizes)
        )
        vector_blocks = probes.withColumn(
            "queue", pmod(F.hash("_row"), num_vector_blocks)
        )
        vector_blocks = vector_blocks.withColumn(
            "shelf", explode(sequence(lit(0), num_centre_blocks - 1))
        )
        centre_blocks = self.centres.filter(num_vector_blocks > 0).withColumn(
            "shelf", pmod(F.hash("code"), num_centre_blocks)
        )
        centre_blocks = centre_blocks.withColumn(
            "queue", explode(sequence(lit(0), num_vector_blocks - 1))
        )
        keys = ("cell", "queue", "shelf")
        cogrouped = vector_blocks.groupBy(*keys).cogroup(centre_blocks.groupBy(*keys))
        return cogrouped.applyInArrow(
            _nearest_centres_in_block, "_row long, code long, similarity double"
        )

    def _blocks_of(self, sizes: np.ndarray) -> Column:
        block_counts = (-(-sizes // self.block_rows)).tolist()
        return from_json(lit(json.dumps(block_counts)), "array<int>")[col("cell")]

    @staticmethod
    def _best(candidates: DataFrame) -> DataFrame:
        """Select the most similar of each row's per-block candidates, breaking ties by lowest code."""
        candidate_list = collect_list(struct("code", "similarity"))
        threshold = F.max("similarity") - ROUNDING_ERROR
        best = array_min(
            F.filter(
                candidate_list, lambda candidate: candidate["similarity"] >= threshold
            )
        )
        return (
            candidates.groupBy("_row").agg(best.alias("best")).select("_row", "best.*")
        )


def find_candidate_cells(
    points: np.ndarray,
    home_cells: np.ndarray,
    best_cosines: np.ndarray,
    pivots: np.ndarray,
    radii: np.ndarray,
) -> np.ndarray:
    """Return a mask of the non-home cells that could match each unit vector's best cosine so far."""
    cosines = points @ pivots.T
    row_indices = np.arange(len(points))
    radius_bound = _angles(cosines) - radii
    # A cell's centres are no closer to the home pivot than to their own.
    pivot_distances = (
        np.sqrt(np.maximum(2 - 2 * pivots[home_cells] @ pivots.T, 0)) + _ANGLE_ERROR
    )
    hyperplane_bound = np.arcsin(
        ((cosines[row_indices, home_cells, None] - cosines) / pivot_distances).clip(
            0, 1
        )
    )
    is_candidate = (
        np.maximum(radius_bound, hyperplane_bound)
        <= _angles(best_cosines)[:, None] + _ANGLE_ERROR
    )
    is_candidate[row_indices, home_cells] = False
    return is_candidate


def _nearest_centres_in_block(vectors: pa.Table, centres: pa.Table) -> pa.Table:
    if not len(vectors) or not len(centres):
        empty = np.zeros(0, np.int64)
        return pa.table({"_row": empty, "code": empty, "similarity": np.zeros(0)})
    centres = centres.sort_by("code")
    nearest_indices, cosines = find_nearest_centroids(
        to_matrix(vectors["embedding"]), to_matrix(centres["weights"])
    )
    codes = centres["code"].take(nearest_indices).cast(pa.int64())
    return pa.table({"_row": vectors["_row"], "code": codes, "similarity": cosines})


def _angles(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(cosines.clip(-1, 1))
