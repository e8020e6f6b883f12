"""Link similar shingle sets by LSH band match, then sketch estimate, then exact Jaccard check.

Candidate pairs are never materialized. Sets are assigned to candidate buckets (the `meeting`
column), where every set on the host side is compared with every set on the guest side. Large
buckets are split into tiles of bounded size. A tile returns only links that merge two groups, so it
never returns more links than it has sets.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    ceil,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    substring,
    when,
    xxhash64,
)

from feedlake.llm.kernels import flatten_bytes, map_batches
from feedlake.llm.set_sketch import (
    REGISTER_TYPE,
    SHINGLE_TYPE,
    JointLikelihood,
    Sketcher,
    unpack_registers,
)
from feedlake.operators.joins import join_dimension, salted_join
from feedlake.sources.scratch import materialize

SETS_PER_BLOCK = 512

# Prune a pair when the log-likelihood ratio of its estimate to the threshold reaches this value.
_DECISIVE_LOG_RATIO = 20.0


@dataclass(frozen=True)
class LinkRule:
    """Links texts whose `shingle_words`-word shingle sets have Jaccard similarity >= `threshold`.

    Candidates match in at least one of `bands` bands of `band_registers` registers. There are no
    false positives. With the defaults, the false negative rate is under 1e-8 at the threshold and
    far lower for more similar pairs; a lower threshold needs narrower bands, see `miss_chance`.
    Each side of a tile holds about `block_shingles` shingles, which affects only the execution plan.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 64
    band_registers: int = 6
    block_shingles: int = 2**20

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")

    @property
    def sketcher(self) -> Sketcher:
        return Sketcher(self.shingle_words, self.bands * self.band_registers)

    @property
    def miss_chance(self) -> float:
        """The probability that a pair exactly at the threshold matches in no band."""
        return (1 - self.threshold**self.band_registers) ** self.bands

    def bucket_entries(self, sketches: DataFrame) -> DataFrame:
        """Return one row per `node` and band, with the band's registers hashed into `bucket`."""
        width = self.band_registers * REGISTER_TYPE.itemsize
        band = explode(sequence(lit(0), lit(self.bands - 1))).alias("band")
        bucket = xxhash64(
            "band", substring("registers", col("band") * width + 1, width)
        )
        return sketches.select("node", "registers", band).select(
            "node", bucket.alias("bucket")
        )


def link_candidate_buckets(
    seats: DataFrame, sets: DataFrame, rule: LinkRule
) -> DataFrame:
    """Return group pairs (`host`, `guest`) with the same connectivity as all links in the buckets.

    `seats` assigns each `node`, with its `n_shingles` and `group`, to a candidate bucket (`meeting`)
    and a side (`hosts`). Nodes in the same group are already connected and are not compared. `sets`
    provides each node's `registers` and `shingles`.
    """

    def compare_tile(tile: pa.Table) -> pa.Table:
        return _tile_links(tile.combine_chunks().to_batches()[0], rule)

    seats = materialize(seats, "seats")
    shapes = _bucket_tile_shapes(seats, rule)
    if not (large_buckets := shapes.filter("rows > 1 AND columns > 1")).isEmpty():
        candidates = _prune_candidates(
            join_dimension(seats, large_buckets, "meeting", "left_semi"), sets, rule
        )
        seats = join_dimension(
            seats, large_buckets, "meeting", "left_anti"
        ).unionByName(candidates)
        shapes = _bucket_tile_shapes(seats := materialize(seats, "seats"), rule)
    tiles = _tiles(seats, shapes)
    with_sets = tiles.join(sets.select("node", "registers", "shingles"), "node")
    by_tile = with_sets.withColumn("tile", explode("tile")).groupBy("meeting", "tile")
    return by_tile.applyInArrow(compare_tile, "host long, guest long")


def _bucket_tile_shapes(seats: DataFrame, rule: LinkRule) -> DataFrame:
    """Count host (`rows`) and guest (`columns`) blocks per bucket, omitting single-tile buckets."""

    def count_blocks(side: Column) -> Column:
        load = greatest(
            col("n_shingles") / rule.block_shingles, lit(1 / SETS_PER_BLOCK)
        )
        return ceil(F.sum(when(side, least(load, lit(1))).otherwise(0)))

    is_host = col("hosts")
    shapes = seats.groupBy("meeting").agg(
        count_blocks(is_host).alias("rows"), count_blocks(~is_host).alias("columns")
    )
    return materialize(shapes.filter("rows * columns != 1"), "meeting-shapes")


def _prune_candidates(seats: DataFrame, sets: DataFrame, rule: LinkRule) -> DataFrame:
    """Prune pairs that cannot link from large buckets, using an upper bound on shingle overlap.

    At threshold t, each set in a link shares at least a fraction t of its shingles, and the smaller
    set at least 2t/(1+t). A set's overlap with any one set is bounded by its overlap with the whole
    opposite side. In linear time, this rules out templated pages with too much unique content, and
    pairs of clusters that are similar but below the threshold.
    """

    def explode_shingles(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        data, offsets = flatten_bytes(batch["shingles"])
        row_indices = np.repeat(
            np.arange(len(batch)), np.diff(offsets) // SHINGLE_TYPE.itemsize
        )
        exploded = batch.select(["meeting", "node", "group", "hosts"]).take(row_indices)
        yield exploded.append_column(
            "key", pa.array(data.view(np.int64) ^ exploded["meeting"].to_numpy())
        )

    with_sets = seats.join(sets.select("node", "shingles"), "node")
    schema = "meeting long, node long, group long, hosts boolean, key long"
    exploded = materialize(
        map_batches(with_sets, explode_shingles, schema), "meeting-shingles"
    )
    is_shared = expr("min(hosts) < max(hosts) AND min(group) < max(group) AS crosses")
    shared_shingles = exploded.groupBy("key").agg(is_shared).filter("crosses")
    counts = (
        salted_join(exploded, shared_shingles, "key")
        .groupBy("meeting", "node", "hosts")
        .count()
    )
    # Add half a shingle of tolerance so rounding cannot prune a pair exactly at the threshold.
    overlap = (col("count") + 0.5) / col("n_shingles")
    threshold = rule.threshold
    candidates = seats.join(counts, ["meeting", "node", "hosts"]).filter(
        overlap >= threshold
    )
    # Split each bucket in two: high-overlap hosts are compared with all guests, and the remaining
    # hosts only with high-overlap guests.
    is_high_overlap = overlap >= 2 * threshold / (1 + threshold)
    is_host = col("hosts")
    halves = array_compact(
        array(when(~is_host | is_high_overlap, 0), when(is_host != is_high_overlap, 1))
    )
    split = candidates.withColumn("half", explode(halves))
    return split.withColumn("meeting", xxhash64("meeting", "half")).select(
        *seats.columns
    )


def _tiles(seats: DataFrame, shapes: DataFrame) -> DataFrame:
    """Add `tile`, the array of tile ids pairing a node's block with each opposite-side block."""
    with_shapes = join_dimension(seats, shapes, "meeting", "left").fillna(
        1, ["rows", "columns"]
    )
    rows = col("rows")
    columns = col("columns")
    node_hash = xxhash64("node")
    row_start = pmod(node_hash, rows) * columns
    row_tiles = sequence(row_start, row_start + columns - 1)
    column_tiles = sequence(pmod(node_hash, columns), rows * columns - 1, columns)
    tile = when(col("hosts"), row_tiles).otherwise(column_tiles).alias("tile")
    return with_shapes.filter(rows * columns > 0).select(
        "meeting", tile, "node", "group", "hosts"
    )


def _tile_links(tile: pa.RecordBatch, rule: LinkRule) -> pa.Table:
    levels = unpack_registers(tile["registers"])
    data, offsets = flatten_bytes(tile["shingles"])
    sets = np.split(data.view(SHINGLE_TYPE), offsets[1:-1] // SHINGLE_TYPE.itemsize)
    sizes = np.diff(offsets).astype(np.int64) // SHINGLE_TYPE.itemsize
    is_host = tile["hosts"].to_numpy(zero_copy_only=False)
    groups = tile["group"].to_numpy()
    bands = _band_keys(levels, rule.bands)
    components, links = groups.copy(), []
    for host in np.flatnonzero(is_host):
        smaller = np.minimum(sizes, sizes[host])
        larger = np.maximum(sizes, sizes[host])
        guests = np.flatnonzero(
            ~is_host
            & (components != components[host])
            & _meets_threshold(smaller, larger, rule)
        )
        guests = guests[(bands[guests] == bands[host]).any(axis=1)]
        if len(guests):
            likelihood = JointLikelihood(
                levels[host], levels[guests], sizes[host], sizes[guests]
            )
            guests = guests[_may_meet_threshold(likelihood, rule.threshold)]
        if len(guests):
            overlaps = _intersection_sizes(
                sets[host], [sets[guest] for guest in guests]
            )
            guests = guests[
                _meets_threshold(overlaps, sizes[host] + sizes[guests] - overlaps, rule)
            ]
        for guest in guests:
            if components[guest] != components[host]:
                components[components == components[guest]] = components[host]
                links.append((groups[host], groups[guest]))
    return pa.table(list(np.array(links, np.int64).reshape(-1, 2).T), ["host", "guest"])


def _band_keys(levels: np.ndarray, num_bands: int) -> np.ndarray:
    """Hash each band of each sketch to an integer, so equal registers give equal keys."""
    banded = levels.reshape(len(levels), num_bands, -1)
    return banded @ np.uint64(65_599) ** np.arange(banded.shape[2], dtype=np.uint64)


def _may_meet_threshold(likelihood: JointLikelihood, threshold: float) -> np.ndarray:
    estimate = np.minimum(likelihood.likeliest(), threshold)
    return (
        likelihood.log_at(estimate) - likelihood.log_at(threshold) < _DECISIVE_LOG_RATIO
    )


def _intersection_sizes(one: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
    """Return the intersection size of the sorted set `one` with each non-empty set in `others`."""
    elements = np.concatenate(others)
    sizes = list(map(len, others))
    found = one.take(np.searchsorted(one, elements), mode="clip") == elements
    return np.add.reduceat(found, np.cumsum(sizes) - sizes, dtype=np.int64)


def _meets_threshold(part: np.ndarray, whole: np.ndarray, rule: LinkRule) -> np.ndarray:
    """Check that `part / whole` meets the threshold, using integer arithmetic so ties pass."""
    threshold = Fraction(f"{rule.threshold:.9f}")
    return part * threshold.denominator >= whole * threshold.numerator
