"""Partition graph edges (ties) into user blocks, to shuffle serialised tiles instead of edges.

Edges are cached in their neighbour's block, joined there with the neighbour's community, and then
shuffled to their user's block, which aggregates them and emits only the relevant candidates. To
avoid skew, the edges of high-degree accounts are salted across all blocks by community.
"""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from feedlake.sources.scratch import cached

# Edges per block: aim for the maximum, but use smaller blocks if cores would otherwise be idle.
_MIN_BLOCK_TIES = 100_000
_MAX_BLOCK_TIES = 1_000_000
_EDGES_PER_TILE = 50_000
# Equivalent to 10,000 edges of minimum strength.
_HUB_DEGREE = 1_000_000
_TILE_SCHEMA = "block int, tile binary"
_CANDIDATE_COLUMNS = ["fid", "degree", "community", "volume"]


@dataclass(frozen=True)
class BlockVotes:
    """Edges with their neighbours' communities, serialised as `tiles` keyed by target block."""

    tiles: DataFrame
    num_ties: int
    fid_type: str

    def count(self) -> int:
        return self.num_ties

    def shortlist(self, total_degree: int) -> DataFrame:
        """Return each user's edge weight (`pull`) to their current and best community per block."""

        def select_candidates(tiles: pa.Table) -> pa.Table:
            votes = _deserialise_tiles(tiles)
            user_codes = _factorise(votes["fid"])
            community_codes = _factorise(votes["community"])
            candidate_codes = _factorise(
                pa.chunked_array([user_codes * len(votes) + community_codes])
            )
            weights = np.bincount(candidate_codes, votes["strength"].to_numpy()).astype(
                np.int64
            )
            vote_idx = np.empty(len(weights), np.intp)
            is_current = np.zeros(len(weights), bool)
            vote_idx[candidate_codes] = np.arange(len(votes))
            is_current[candidate_codes[votes["is_own"].to_numpy()]] = True
            score_inputs = votes.select(["degree", "volume", "lot"]).columns
            degree, volume, tiebreaker = (
                column.to_numpy()[vote_idx] for column in score_inputs
            )
            gain = weights - (volume - is_current * degree) / total_degree * degree
            scores = gain + np.where(is_current, 1, tiebreaker / 2**31) / 1000
            np.maximum.at(
                best_scores := np.full(user_codes.max() + 1, -np.inf),
                user_codes[vote_idx],
                scores,
            )
            is_selected = is_current | (scores == best_scores[user_codes[vote_idx]])
            columns = [
                *votes.select(_CANDIDATE_COLUMNS).take(vote_idx[is_selected]).columns,
                weights[is_selected],
                is_current[is_selected],
            ]
            return pa.table(columns, [*_CANDIDATE_COLUMNS, "pull", "is_own"])

        schema = f"""fid {self.fid_type}, degree bigint, community {self.fid_type}, volume bigint,
            pull bigint, is_own boolean"""
        num_blocks = _num_blocks(self.tiles.sparkSession, self.count())
        return (
            _repartition_by_block(self.tiles, num_blocks)
            .groupBy("block")
            .applyInArrow(select_candidates, schema)
        )


@contextmanager
def in_blocks(ties: DataFrame) -> Iterator[Callable[[DataFrame], BlockVotes]]:
    """Partition and cache edges (`fid`, `degree`, `neighbour`, `strength`) for reuse across sweeps.

    Yields a function that builds the votes from each `neighbour`'s `community` and its `volume`.
    """
    num_blocks = _num_blocks(ties.sparkSession, num_ties := ties.count())

    def get_block_id(user_col: str) -> Column:
        return pmod(F.hash(user_col), lit(num_blocks))

    def serialise_block(block: pa.Table) -> pa.Table:
        tiles = block.drop_columns("block").sort_by("home").to_batches(_EDGES_PER_TILE)
        return _packed([block["block"][0].as_py()] * len(tiles), tiles)

    def route_votes(tiles: pa.Table, memberships: pa.Table) -> pa.Table:
        if not len(tiles):
            return _packed([], [])
        votes = _deserialise_tiles(tiles)
        matched = memberships.take(
            pc.index_in(votes["neighbour"], memberships["neighbour"])
        )
        for name in ("community", "volume", "lot"):
            votes = votes.append_column(name, matched[name])
        salt = (votes["degree"].to_numpy() > _HUB_DEGREE) * (
            votes["lot"].to_numpy() % num_blocks
        )
        target = (votes["home"].to_numpy() + salt) % num_blocks
        votes = votes.drop_columns(["neighbour", "home"]).take(
            np.argsort(target, kind="stable")
        )
        blocks = np.flatnonzero(sizes := np.bincount(target))
        return _packed(
            blocks, map(votes.slice, (sizes.cumsum() - sizes)[blocks], sizes[blocks])
        )

    def build_votes(memberships: DataFrame) -> BlockVotes:
        memberships = memberships.withColumns(
            {"block": get_block_id("neighbour"), "lot": F.hash("community")}
        )
        cogrouped = cached_tiles.groupBy("block").cogroup(
            _repartition_by_block(memberships, num_blocks).groupBy("block")
        )
        return BlockVotes(
            cogrouped.applyInArrow(route_votes, _TILE_SCHEMA),
            num_ties,
            dict(ties.dtypes)["fid"],
        )

    edge_columns = {
        "block": get_block_id("neighbour"),
        "home": get_block_id("fid"),
        "strength": col("strength").cast("smallint"),
        "is_own": col("fid") == col("neighbour"),
    }
    partitioned = _repartition_by_block(
        ties.dropna(subset="neighbour").withColumns(edge_columns), num_blocks
    )
    tiles = _repartition_by_block(
        partitioned.groupBy("block").applyInArrow(serialise_block, _TILE_SCHEMA),
        num_blocks,
    )
    with cached(tiles.sortWithinPartitions("block")) as cached_tiles:
        # The planner only uses a cache's partitioning once the cache is materialised.
        cached_tiles.count()
        yield build_votes


def _num_blocks(spark: SparkSession, num_ties: int) -> int:
    cores = spark.sparkContext.defaultParallelism
    return max(num_ties // _MAX_BLOCK_TIES + 1, min(num_ties // _MIN_BLOCK_TIES, cores))


def _repartition_by_block(rows: DataFrame, num_blocks: int) -> DataFrame:
    return rows.repartitionById(num_blocks, "block")


def _factorise(values: pa.ChunkedArray) -> np.ndarray:
    """Encode values as zero-based integer codes, with equal values sharing a code."""
    return (
        values.combine_chunks().dictionary_encode().indices.to_numpy().astype(np.int64)
    )


def _packed(
    blocks: Iterable[int], tiles: Iterable[pa.Table | pa.RecordBatch]
) -> pa.Table:
    def serialise_tile(tile: pa.Table | pa.RecordBatch) -> bytes:
        with pa.ipc.new_stream(sink := pa.BufferOutputStream(), tile.schema) as stream:
            stream.write(tile)
        return sink.getvalue().to_pybytes()

    payloads = pa.array(list(map(serialise_tile, tiles)), pa.binary())
    return pa.table({"block": pa.array(blocks, pa.int32()), "tile": payloads})


def _deserialise_tiles(tiles: pa.Table) -> pa.Table:
    tables = [pa.ipc.open_stream(tile.as_buffer()).read_all() for tile in tiles["tile"]]
    return pa.concat_tables(tables).combine_chunks()
