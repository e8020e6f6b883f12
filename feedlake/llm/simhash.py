"""Group near-duplicates by SimHash (Charikar, 2002), searching with the pigeonring principle.

Split the bits of two fingerprints into a ring of m segments. If they differ in at most d bits, there
is a starting segment from which every chain of l consecutive segments contains at most l * d / m
differing bits (Qin and Xiao, 2018). With m = d + 1 the chain's first segment matches exactly and
serves as the bucket key. Longer chains prune a bucket's pairs before the full Hamming check.

A bucket too large for one task is split using a new ring over the bits that still vary within it.
The same argument applies recursively, so buckets stay bounded at any scale and no link is lost.

Splitting does little for a dense cluster, whose members match in most segments. Fingerprints near
the centroid of an oversized bucket are therefore grouped first, without pairwise comparison, and
only cross-group pairs remain candidates. A bucket dominated by one group is not split at all: its
few other members are compared with that group tile by tile.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    bit_and,
    bit_count,
    bit_or,
    bitwise_not,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    isnull,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from feedlake.graph.connectivity import connected_components
from feedlake.llm.expressions import let
from feedlake.llm.frames import left_join_lookup
from feedlake.llm.kernels import (
    map_batches,
    to_python_values,
    run_starts,
    sanitised_text,
    with_kernel,
)
from feedlake.operators.joins import join_dimension, salted_join
from feedlake.sources.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
BUCKET_SIZE = 1_024

_SEED = 42
_MAX_DISTANCE_SUPPORTED = 15
# Beyond this Hamming distance from a bucket's centroid, fingerprints are sparse enough to split well.
_DENSE_RADIUS = 8
_BUCKETS_PER_TILE = 8


def with_simhash(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add `fingerprint`, a long whose bits are those set in more than half of the shingle hashes.

    Shingles are runs of `shingle_words` words from the full text, with A-Z lower-cased, joined by
    spaces and hashed with XXH64. A shorter text yields a single shingle. A null text or one without
    words has a fingerprint of zero.
    """
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")

    def kernel(texts: pa.Array) -> list:
        return [[_fingerprint(text, shingle_words) for text in to_python_values(texts)]]

    return with_kernel(
        docs, kernel, "fingerprint long", sanitised_text().cast("binary")
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` for every input row.

    Fingerprints link if their Hamming distance is at most `max_distance`. `component_id` is the
    smallest `doc_id` in the row's connected component, or null if all its ids are null. Rows with a
    null id are grouped normally. Duplicate rows are preserved, and empty input gives empty output.
    """
    members = _assign_groups(docs, shingle_words, max_distance)
    return members.select(
        "key.doc_id", "fingerprint", col("keeper.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate `docs`, keeping exactly one full row per `near_duplicate_groups` group.

    The row with the smallest `doc_id` is kept. Null ids sort last and ties are broken by text hash.
    If rows match on both, only one is kept.
    """
    members = _assign_groups(docs, shingle_words, max_distance)
    key_counts = members.groupBy(
        "key", (col("key") == col("keeper")).alias("stays")
    ).count()
    duplicates = key_counts.filter(~col("stays") | (col("count") > 1)).drop("count")
    duplicates = materialize(duplicates, "near-duplicates")
    flagged = left_join_lookup(docs, _row_key(), duplicates)
    deduplicated = flagged.filter(col("stays").isNull())
    if not duplicates.filter("stays").isEmpty():
        deduplicated = deduplicated.union(
            flagged.filter("stays").dropDuplicates(["key"])
        )
    return deduplicated.select("row.*")


def hamming_links(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Return pairs (`low`, `high`) with the same connectivity as all links within `max_distance`.

    Input `fingerprint` values must be distinct. Each task returns a spanning forest of the links it
    finds, so pairs never greatly outnumber fingerprints. Buckets larger than `bucket_size` are
    split further; this affects the execution plan, not the result.
    """
    build_forest, links = partial(_spanning_forest, max_distance=max_distance), []
    for guaranteed_links, buckets in search_levels(
        fingerprints, max_distance, bucket_size
    ):
        links += [
            guaranteed_links,
            map_batches(buckets, build_forest, "low long, high long"),
        ]
    return reduce(DataFrame.union, (df for df in links if df is not None)).distinct()


def search_levels(
    fingerprints: DataFrame, max_distance: int, bucket_size: int
) -> Iterator[tuple[DataFrame | None, DataFrame]]:
    """For each level of splitting, yield any guaranteed links and the buckets left to compare.

    Each bucket row has its `chain` of segments, and its fingerprints in `all`, sorted by `group`.
    """
    if not 0 <= max_distance <= _MAX_DISTANCE_SUPPORTED:
        raise ValueError(
            f"the distance must be from 0 to {_MAX_DISTANCE_SUPPORTED} bits"
        )
    num_segments = max_distance + 1
    # Above this size a bucket has a varying bit for every segment, so splitting it makes progress.
    max_size = max(bucket_size, 2**num_segments)
    members = sort_array(collect_list(struct("group", "fingerprint"))).alias("all")
    full_ring = _segment_masks(lit(-1), num_segments).alias("ring")
    pending = fingerprints.select(
        "fingerprint", col("fingerprint").alias("group"), full_ring
    )
    entries = _bucket_entries(pending, num_segments)
    while not (
        oversized := _find_oversized_buckets(entries, max_size, num_segments)
    ).isEmpty():
        guaranteed_links = _find_guaranteed_links(
            join_dimension(entries, oversized, "bucket"), min(max_distance // 2, 2)
        )
        if guaranteed_links is not None:
            remapped = join_dimension(
                pending, guaranteed_links.toDF("joined", "group"), "group", "left"
            )
            pending = remapped.withColumn("group", coalesce("joined", "group")).drop(
                "joined"
            )
            entries = _bucket_entries(
                materialize(pending, "grouped-fingerprints"), num_segments
            )
        with_stats = join_dimension(
            entries, _with_largest_group(oversized, entries), "bucket", "left"
        )
        ready = with_stats.filter(
            isnull("ring") | col("outsiders").between(1, max_size)
        )
        yield guaranteed_links, _assign_tiles(ready, max_size).groupBy(
            "bucket", "tile", "chain"
        ).agg(members)
        remaining = with_stats.filter(col("outsiders") > max_size).select(
            "fingerprint", "group", "ring"
        )
        pending = materialize(remaining.distinct(), "crowded-fingerprints")
        entries = _bucket_entries(pending, num_segments)
    yield None, entries.groupBy("bucket", "chain").agg(members)


def _fingerprint(text: bytes, shingle_words: int) -> int:
    tokens = text.lower().split()
    shifted = (tokens[start:] for start in range(min(shingle_words, len(tokens))))
    hashes = [
        xxhash.xxh64_digest(b" ".join(shingle), _SEED) for shingle in zip(*shifted)
    ]
    hash_bits = np.unpackbits(np.frombuffer(b"".join(hashes), np.uint8)).reshape(-1, 64)
    majority = hash_bits.sum(axis=0, dtype=np.uint32) > len(hashes) // 2
    return int.from_bytes(np.packbits(majority), "big", signed=True)


def _row_key() -> Column:
    """Build a row key from the id and text hash that sorts a group's canonical row first."""
    fields = {
        "no_id": isnull("doc_id"),
        "doc_id": col("doc_id"),
        "text": xxhash64("text"),
    }
    return struct(*(value.alias(name) for name, value in fields.items()))


def _assign_groups(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """Return each row's `key` and `fingerprint`, with its group's canonical key as `keeper`."""
    keyed = docs.select(_row_key().alias("key"), "text")
    simhashes = materialize(
        with_simhash(keyed, shingle_words).drop("text"), "simhashes"
    )
    # Deduplicate fingerprints first, so the number of exact copies does not affect the search.
    min_keys = materialize(
        simhashes.groupBy("fingerprint").agg(F.min("key").alias("first")), "distinct"
    )
    links = materialize(hamming_links(min_keys, max_distance), "simhash-links")
    components = (
        connected_components(links)
        .toDF("fingerprint", "component")
        .join(min_keys, "fingerprint")
    )
    components = materialize(components, "simhash-components")
    canonical_keys = components.groupBy("component").agg(F.min("first").alias("keeper"))
    remapped = salted_join(components, canonical_keys, "component").select(
        "fingerprint", "keeper"
    )
    canonical_key = coalesce("keeper", "first").alias("keeper")
    key_lookup = min_keys.join(remapped, "fingerprint", "left").select(
        "fingerprint", canonical_key
    )
    return salted_join(simhashes, key_lookup, "fingerprint")


def _segment_masks(bits: Column, num_segments: int) -> Column:
    """Split the set bits into `num_segments` consecutive masks of nearly equal size."""

    def build_masks(bit_masks: Column) -> Column:
        def build_mask(segment: Column) -> Column:
            segment_bits = F.filter(
                bit_masks,
                lambda _, i: floor(i * num_segments / size(bit_masks)) == segment,
            )
            return aggregate(segment_bits, zero, lambda acc, bit: acc.bitwiseOR(bit))

        return transform(sequence(lit(0), lit(num_segments - 1)), build_mask)

    zero = lit(0).cast("long")
    return let(_single_bit_masks(bits), build_masks)


def _single_bit_masks(bits: Column) -> Column:
    """Return one mask per set bit, least significant first."""
    single_bits = expr(f"array({', '.join(f'1L << {shift}' for shift in range(64))})")
    return F.filter(single_bits, lambda bit: bit.bitwiseAND(bits) != 0)


def _bucket_entries(unsettled: DataFrame, num_segments: int) -> DataFrame:
    """Return one bucket entry per fingerprint and ring segment, with the `chain` starting there."""
    ring, chain = col("ring"), col("chain")
    rotations = [
        array(*(ring[(s + i) % num_segments] for i in range(num_segments)))
        for s in range(num_segments)
    ]
    entries = unsettled.select(
        "fingerprint", "group", explode(array(*rotations)).alias("chain")
    )
    key_bits = col("fingerprint")
    for segment in range(1, num_segments):
        key_bits = key_bits.bitwiseAND(bitwise_not(chain[segment]))
    return entries.withColumn("bucket", xxhash64(chain, key_bits))


def _find_oversized_buckets(
    entries: DataFrame, bucket_size: int, num_segments: int
) -> DataFrame:
    """Return each `bucket` larger than `bucket_size`, with a new `ring` over its varying bits."""
    varying_bits = bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint"))
    bucket_stats = entries.groupBy("bucket").agg(
        count("*").alias("size"), varying_bits.alias("varying")
    )
    oversized = bucket_stats.filter(col("size") > bucket_size)
    rings = oversized.select(
        "bucket", _segment_masks(col("varying"), num_segments).alias("ring")
    )
    return materialize(rings, "crowded-buckets")


def _with_largest_group(oversized: DataFrame, entries: DataFrame) -> DataFrame:
    """Add each bucket's `largest` group, its size (`insiders`) and the remainder (`outsiders`)."""
    group_sizes = (
        join_dimension(entries, oversized, "bucket", "left_semi")
        .groupBy("bucket", "group")
        .count()
    )
    bucket_stats = group_sizes.groupBy("bucket").agg(
        F.max(struct("count", "group"))["group"].alias("largest"),
        F.max("count").alias("insiders"),
        (F.sum("count") - F.max("count")).alias("outsiders"),
    )
    return materialize(oversized.join(bucket_stats, "bucket"), "crowded-buckets")


def _assign_tiles(entries: DataFrame, bucket_size: int) -> DataFrame:
    """Add `tile`: hash-partition a bucket's largest group and replicate the rest to every tile."""
    num_tiles = coalesce(
        ceil(col("insiders") / (_BUCKETS_PER_TILE * bucket_size)), lit(1)
    )
    hashed_tile = array(pmod(xxhash64("fingerprint"), num_tiles))
    tiles = when(expr("group = largest"), hashed_tile).otherwise(
        sequence(lit(0), num_tiles - 1)
    )
    return entries.withColumn("tile", explode(tiles))


def _find_guaranteed_links(entries: DataFrame, max_flips: int) -> DataFrame | None:
    """Return group pairs (`low`, `high`) guaranteed to be connected, or None if there are none.

    Each fingerprint is expanded to every point up to `max_flips` bit flips towards its bucket's
    centroid (the bitwise majority). Fingerprints that share a point are within `2 * max_flips` bits
    of each other, so grouping by point finds them.
    """
    majority_bits = (
        f"if(avg(fingerprint >> {bit} & 1) > 0.5, 1L << {bit}, 0)" for bit in range(64)
    )
    centroids = entries.groupBy("bucket").agg(
        expr(" | ".join(majority_bits)).alias("middle")
    )
    diff_bits = col("fingerprint").bitwiseXOR(col("middle"))
    near_centroid = join_dimension(
        entries, materialize(centroids, "bucket-middles"), "bucket"
    )
    near_centroid = near_centroid.filter(bit_count(diff_bits) <= _DENSE_RADIUS)
    points = near_centroid.select(
        "group", col("fingerprint").alias("point"), "middle"
    ).distinct()
    for _ in range(max_flips):
        flip = explode(
            array_append(_single_bit_masks(expr("point ^ middle")), lit(0).cast("long"))
        )
        points = points.withColumn("flip", flip).withColumn(
            "point", expr("point ^ flip")
        )
    min_group = F.min("group").over(Window.partitionBy("point")).alias("low")
    collisions = (
        points.select("group", "point")
        .distinct()
        .select(min_group, col("group").alias("high"))
    )
    if (
        pairs := materialize(
            collisions.filter("low != high").distinct(), "certain-links"
        )
    ).isEmpty():
        return None
    links = (
        connected_components(pairs)
        .selectExpr("component AS low", "fid AS high")
        .filter("low != high")
    )
    return materialize(links, "certain-groups")


def _spanning_forest(
    buckets: pa.RecordBatch, max_distance: int
) -> Iterator[pa.RecordBatch]:
    """For a batch of buckets, pair each linked group with the smallest group id in its component."""
    groups, fingerprints = (
        field.to_numpy() for field in buckets["all"].flatten().flatten()
    )
    sizes = buckets["all"].value_lengths().to_numpy()
    chains = buckets["chain"].flatten().to_numpy().reshape(-1, max_distance + 1)
    nodes, node_indices = np.unique(groups, return_inverse=True)
    roots = np.arange(len(nodes))
    for left, right in _find_close_pairs(
        fingerprints.view(np.uint64), groups, sizes, chains.view(np.uint64)
    ):
        roots = _union_pairs(roots, node_indices[left], node_indices[right])
    is_linked = nodes[roots] != nodes
    yield pa.record_batch({"low": nodes[roots[is_linked]], "high": nodes[is_linked]})


def _find_close_pairs(
    fingerprints: np.ndarray, groups: np.ndarray, sizes: np.ndarray, chains: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield indices of same-bucket, cross-group pairs that pass the chain and Hamming filters.

    Buckets are concatenated in `fingerprints`. Each iteration pairs every index with the one at a
    fixed offset past the end of its group, in all buckets at once, so memory use stays proportional
    to the batch size.
    """
    num_segments = chains.shape[1]
    max_distance = num_segments - 1
    prefix_masks = np.repeat(
        np.bitwise_or.accumulate(chains, axis=1), sizes, axis=0
    ).T.copy()
    bucket_ends = np.repeat(np.cumsum(sizes), sizes)
    is_group_start = run_starts(bucket_ends, groups)
    group_ends = np.append(np.flatnonzero(is_group_start), len(fingerprints))[
        np.cumsum(is_group_start)
    ]
    active = np.arange(len(fingerprints))
    for offset in range((bucket_ends - group_ends).max(initial=0)):
        indices = active = active[group_ends[active] + offset < bucket_ends[active]]
        diff_bits = fingerprints[indices] ^ fingerprints[group_ends[indices] + offset]
        for length in range(2, num_segments):
            chain_distance = np.bitwise_count(
                diff_bits & prefix_masks[length - 1][indices]
            )
            is_viable = chain_distance <= length * max_distance // num_segments
            indices = indices[is_viable]
            diff_bits = diff_bits[is_viable]
        matches = indices[np.bitwise_count(diff_bits) <= max_distance]
        yield matches, group_ends[matches] + offset


def _union_pairs(roots: np.ndarray, one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Merge the given pairs with vectorized union-find and return each node's (smallest) root."""
    while (is_disjoint := roots[one] != roots[other]).any():
        one = roots[one[is_disjoint]]
        other = roots[other[is_disjoint]]
        np.minimum.at(roots, np.maximum(one, other), np.minimum(one, other))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
    return roots
