"""Approximate nearest-neighbour search over casts, without an all-pairs comparison.

Embeddings are indexed in a tree of cells. Each cast first searches its home cell, which gives a
radius that bounds its true neighbours. It then probes every other cell whose boundaries are well
within that radius: none for a cast far from any boundary, and as many as needed otherwise. The
matches are shuffled back to the home cell and merged into the final top k.

Every probe is a shuffled row, so cells are as large as a task can hold. Each task splits its cell
into small subcells and prunes them by the same rule to limit the number of comparisons.

The number of rows per task is bounded: cell sizes are capped and probes are batched. Among casts
with identical normalised embeddings only the first few are searched, since they are the exact
nearest neighbours of all the other duplicates.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, desc, lit, struct, xxhash64

from feedlake.functions.vectors import from_matrix, to_matrix, normalise_rows
from feedlake.learning.cell_tree import (
    SAMPLE_ROWS,
    CellTree,
    CellBatches,
    Split,
    to_unit_vectors,
)
from feedlake.learning.clustering import block_slices
from feedlake.operators.joins import join_dimension
from feedlake.operators.ranking import top_k
from feedlake.session import get_shuffle_partitions
from feedlake.sources.scratch import materialize

RADIUS_FACTOR = 0.35
MAX_TASK_ROWS = 200_000

# Cells up to this size use brute force. Larger ones are split into subcells of half this size.
_SUBCELL_ROWS = 2_000
# Small tables use smaller cells so that this many tasks can still run in parallel.
_MIN_CELLS = 32
_RESULTS_PER_BATCH = 10_000
# Sentinel below any cosine similarity.
_NO_MIN_SIMILARITY = -2.0
_CROSS_CELL_MATCH_TYPES = {
    "home": "int64",
    "place": "int32",
    "neighbour_hash": "string",
    "similarity": "double",
}


class SearchPlan(NamedTuple):
    """Each cell's `members`, their within-cell matches (`home`) and their probes (`visits`)."""

    members: DataFrame
    home: DataFrame
    visits: DataFrame


def find_similar_casts(
    embeddings: DataFrame,
    k: int = 5,
    reach: float = RADIUS_FACTOR,
    max_task_rows: int = MAX_TASK_ROWS,
) -> DataFrame:
    """Return up to `k` neighbours per valid embedding, with exact cosine similarity and `rank`.

    A cell is probed if its boundaries are within `reach` times the radius. Recall is about 95% at
    0.35; at 1 the search is exact.
    """
    unit_vector = _normalise_embedding("embedding")
    keyed = embeddings.withColumn(
        "vector_id", struct(xxhash64(unit_vector), F.hash(unit_vector))
    )
    representatives = materialize(
        top_k(keyed, ["vector_id"], ["hash"], k + 1), "vectors"
    )
    members, home, probes = plan_search(representatives, k, reach, max_task_rows)
    num_tasks = _num_tasks(representatives, max_task_rows)
    cross_cell_matches = _search_across_cells(
        CellBatches(probes, max_task_rows), members, k, reach, num_tasks
    )
    neighbours = _merge_top_k(home, cross_cell_matches, k, num_tasks)
    cutoff_rows = representatives.filter(col("rank") > k)
    return (
        neighbours
        if cutoff_rows.isEmpty()
        else neighbours.union(_match_duplicates(keyed, representatives, cutoff_rows))
    )


def plan_search(
    vectors: DataFrame,
    k: int,
    reach: float = RADIUS_FACTOR,
    max_task_rows: int = MAX_TASK_ROWS,
) -> SearchPlan:
    """Build the cell tree, search each vector's home cell, and select the other cells to probe.

    At most `k` + 1 vectors may be identical after normalisation.
    """
    vectors = vectors.select("hash", "embedding")
    max_cell_rows = min(
        max(vectors.count() // _MIN_CELLS, _SUBCELL_ROWS), max_task_rows
    )
    tree = CellTree.grow(vectors, max(max_cell_rows, k + 1))
    cells = tree.with_cell(vectors).repartition(
        _num_tasks(vectors, max_task_rows), "cell"
    )
    home = materialize(_search_within_cells(cells, k, reach), "home-matches")
    queries = home.select(
        col("cell").alias("home"), "place", "embedding", "floor", "radius"
    )
    probes = tree.leaves_within(queries, "radius").filter("cell != home").drop("radius")
    return SearchPlan(home.select("hash", "embedding", "cell"), home, probes)


def _num_tasks(vectors: DataFrame, max_task_rows: int) -> int:
    """Return a task count of about one per cell.

    Rows are small but expensive to process, so partitions are not coalesced.
    """
    return max(
        get_shuffle_partitions(vectors.sparkSession),
        4 * vectors.count() // max_task_rows,
    )


def _normalise_embedding(embedding: str) -> Column:
    @arrow_udf("array<float>")
    def normalise(vectors: pa.Array) -> pa.Array:
        return from_matrix(normalise_rows(to_matrix(vectors)).astype(np.float32))

    return normalise(embedding)


def _search_within_cells(members: DataFrame, k: int, reach: float) -> DataFrame:
    """Find each cast's home-cell `matches`, similarity threshold (`floor`) and search `radius`.

    Within a cell, casts are identified by `place`, their index when sorted by hash.
    """

    def search(cell: pa.Table) -> pa.Table:
        points = to_unit_vectors(cell := cell.sort_by("hash"))
        matches, floor = _best(points, points, k, reach)
        new_columns = {
            "place": np.arange(len(cell), dtype=np.int32),
            "matches": from_matrix(matches),
            "floor": floor,
            "radius": _search_radius(floor, reach),
        }
        return pa.table({**dict(zip(cell.column_names, cell.columns)), **new_columns})

    schema = """hash string, embedding array<float>, cell bigint, place int, matches array<int>,
        floor float, radius float"""
    return members.groupBy("cell").applyInArrow(search, schema)


def _search_across_cells(
    probe_batches: CellBatches, members: DataFrame, k: int, reach: float, num_tasks: int
) -> DataFrame:
    def search(batch: pa.Table, cell: pa.Table) -> pa.Table:
        if not (len(batch) and len(cell)):
            return pa.schema(_CROSS_CELL_MATCH_TYPES).empty_table()
        queries, points = to_unit_vectors(batch), to_unit_vectors(
            cell := cell.sort_by("hash")
        )
        matches, _ = _best(queries, points, k, reach, batch["floor"].to_numpy())
        query_idx, point_idx, similarity = _score_matches(queries, points, matches)
        query_keys = batch.select(["home", "place"]).take(query_idx)
        return pa.table(
            [*query_keys.columns, cell["hash"].take(point_idx), similarity],
            list(_CROSS_CELL_MATCH_TYPES),
        )

    schema = "home bigint, place int, neighbour_hash string, similarity double"
    return probe_batches.meet(members, search, schema, num_tasks)


def _merge_top_k(
    home: DataFrame, cross_cell_matches: DataFrame, k: int, num_tasks: int
) -> DataFrame:
    """Merge each cast's home-cell and cross-cell matches and keep the top `k`."""

    def rank_matches(cell: pa.Table, probe_matches: pa.Table) -> pa.Table:
        points = to_unit_vectors(cell := cell.sort_by("place"))
        query_idx, point_idx, similarity = _score_matches(
            points, points, to_matrix(cell["matches"]).astype(int)
        )
        sort_keys = {
            "place": "ascending",
            "similarity": "descending",
            "neighbour_hash": "ascending",
        }
        candidates = pa.table(
            [query_idx.astype(np.int32), similarity, cell["hash"].take(point_idx)],
            [*sort_keys],
        )
        candidates = pa.concat_tables(
            [candidates, probe_matches.select([*sort_keys]).cast(candidates.schema)]
        )
        sorted_idx = pc.sort_indices(
            candidates := candidates.combine_chunks(), list(sort_keys.items())
        ).to_numpy()
        positions = candidates["place"].to_numpy()[sorted_idx]
        ranks = (
            np.arange(len(positions)) - np.searchsorted(positions, positions) + 1
        ).astype(np.int32)
        neighbours = candidates.take(sorted_idx[ranks <= k]).append_column(
            "rank", pa.array(ranks[ranks <= k])
        )
        neighbours = neighbours.set_column(
            0, "hash", cell["hash"].take(neighbours["place"])
        )
        return pa.Table.from_batches(
            neighbours.to_batches(_RESULTS_PER_BATCH), neighbours.schema
        )

    order_by = [desc("similarity"), "neighbour_hash"]
    probe_matches = top_k(
        cross_cell_matches.repartition(num_tasks, "home"),
        ["home", "place"],
        order_by,
        k,
    ).drop("rank")
    cells = home.drop("floor", "radius").repartition(num_tasks, "cell")
    schema = "hash string, neighbour_hash string, similarity double, rank int"
    return (
        cells.groupBy("cell")
        .cogroup(probe_matches.groupBy("home"))
        .applyInArrow(rank_matches, schema)
    )


def _match_duplicates(
    keyed: DataFrame, representatives: DataFrame, cutoff_rows: DataFrame
) -> DataFrame:
    """Return neighbours for the duplicates that sort after the last searched one (`cutoff_rows`)."""
    cutoffs = cutoff_rows.selectExpr("vector_id", "hash AS last_searched")
    candidates = representatives.selectExpr(
        "vector_id", "hash AS neighbour_hash", "rank"
    )
    neighbours = join_dimension(candidates, cutoffs, "vector_id").filter(
        "neighbour_hash < last_searched"
    )
    duplicates = join_dimension(
        keyed.drop("embedding"), neighbours, "vector_id"
    ).filter("hash > last_searched")
    return duplicates.select(
        "hash", "neighbour_hash", lit(1.0).alias("similarity"), "rank"
    )


def _search_radius(floor: np.ndarray, reach: float) -> np.ndarray:
    return np.float32(reach) * np.sqrt(np.maximum(2 - 2 * floor, 0))


def _score_matches(
    queries: np.ndarray, points: np.ndarray, matches: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query index, point index and double-precision cosine similarity of each match."""
    cosines = np.column_stack(
        [np.vecdot(queries, points[column]) for column in matches.T]
    )
    return (is_valid := matches >= 0).nonzero()[0], matches[is_valid], cosines[is_valid]


def _best(
    queries: np.ndarray,
    points: np.ndarray,
    k: int,
    reach: float,
    floor: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's `k` nearest point indices, padded with -1, and its similarity threshold.

    With a per-query `floor`, only points with a higher similarity match. Without one, the queries
    must be the points themselves and self-matches are excluded. Comparisons use single precision.
    """
    top_indices = np.full((len(queries), k), -1, np.int32)
    top_scores = np.full(
        top_indices.shape,
        _NO_MIN_SIMILARITY if floor is None else floor[:, None],
        np.float32,
    )
    queries_f32 = queries.astype(np.float32)

    def update_top_k(
        query_idx: np.ndarray, point_idx: np.ndarray, exclude_self: bool = False
    ) -> None:
        transposed = np.ascontiguousarray(points[point_idx].T, np.float32)
        for block in (
            block_slices(len(query_idx), len(point_idx)) if len(point_idx) else ()
        ):
            cosines = queries_f32[active_idx := query_idx[block]] @ transposed
            if exclude_self:
                np.fill_diagonal(cosines[:, block], -np.inf)
            while len(active_idx):
                rows = np.arange(len(cosines))
                best = cosines.argmax(axis=1)
                cosine = cosines[rows, best]
                worst = top_scores[active_idx].argmin(axis=1)
                cosines[rows, best] = -np.inf
                improved = cosine > top_scores[active_idx, worst]
                cosines = cosines if improved.all() else cosines[improved]
                active_idx = active_idx[improved]
                top_scores[active_idx, worst[improved]] = cosine[improved]
                top_indices[active_idx, worst[improved]] = point_idx[best[improved]]

    sample = points[np.random.default_rng(0).permutation(len(points))[:SAMPLE_ROWS]]
    num_subcells = (
        math.ceil(2 * len(points) / _SUBCELL_ROWS) if len(points) > _SUBCELL_ROWS else 1
    )
    split = Split.fit(sample, num_subcells)
    subcells = list(map(np.flatnonzero, split.within(points, None)))
    for subcell in subcells if floor is None else ():
        update_top_k(subcell, subcell, exclude_self=True)
    for subcell, probe_mask in zip(
        subcells, split.within(queries, _search_radius(top_scores.min(axis=1), reach))
    ):
        if floor is None:
            probe_mask[subcell] = False
        update_top_k(np.flatnonzero(probe_mask), subcell)
    return top_indices, top_scores.min(axis=1)
