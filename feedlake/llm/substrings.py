"""Substring deduplication: remove passages that already appear in an earlier document.

Each fixed-size window of words gets a Rabin-Karp hash. Spark groups equal hashes, finds the first
document for each, and routes later occurrences back to their documents, where overlapping windows
are merged into maximal intervals. A window repeated within one document, such as a run of zeros, is
compared only once. Its repeats are routed directly to the document's bucket and are removed only if
the first occurrence is.

A second, independent hash assigns each window to a bucket. The bucket count scales with the corpus
while bucket size stays bounded, so a window is compared with at most a few million others and the
probability of a false match on its 64-bit hash stays below 1e-12.
"""

import itertools
import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    octet_length,
    struct,
    xxhash64,
)

from feedlake.llm.frames import left_join_lookup
from feedlake.llm.kernels import (
    map_batches,
    to_python_values,
    run_starts,
    sanitised_text,
    with_kernel,
)
from feedlake.llm.window_blocks import BLOCK_SCHEMA, MAX_FAN_OUT, Router, Windows
from feedlake.session import get_shuffle_partitions
from feedlake.sources.scratch import materialize

WINDOW_WORDS = 50

# Base of the polynomial hash modulo 2**64. Any odd number with well-mixed bits works.
_HASH_BASE = 0x9E3779B97F4A7C15
# Longer polynomials modulo a power of two collide on some periodic texts, regardless of the base.
_MAX_DEGREE = 64
_MAX_DOC_ID = 2**63 - 1
_TEXT_BYTES_PER_BUCKET = 8 * 1024 * 1024
_INTERVALS_SCHEMA = (
    "doc_id long, variant long, removed array<struct<start: int, end: int>>"
)


def remove_repeated_passages(
    docs: DataFrame, window_words: int = WINDOW_WORDS, max_fan_out: int = MAX_FAN_OUT
) -> DataFrame:
    """Remove from each `text` the words covered by a window that also occurs in a lower `doc_id`.

    Duplicates are detected on the original input. Adds `n_words`, `n_removed` and `removed`, the
    maximal half-open intervals of zero-based word indices. Whitespace outside them is preserved.

    A null text stays null and has no words. Repeats within one `doc_id` do not trigger removal, so
    duplicate rows get identical results. Ids are integers, and a null id is treated as the largest.
    Empty input gives empty output. `max_fan_out` affects the query plan, not the result; with the
    default, a single shuffle of the windows handles 64 GiB of text.
    """
    if window_words < 1:
        raise ValueError("a window has at least one word")
    key, num_buckets = _choose_key_and_num_buckets(docs)
    texts = docs.select(key.alias("key"), sanitised_text().alias("text")).select(
        "key.*", "text"
    )
    router = Router.for_buckets(num_buckets, max_fan_out)
    intervals = _removal_intervals(texts, window_words, router)
    keyed_intervals = intervals.select(
        struct("doc_id", "variant").alias("key"), "removed"
    )
    joined = left_join_lookup(
        docs, key, materialize(keyed_intervals, "removal-intervals")
    ).select("row", "row.text", coalesce("removed", array()).alias("removed"))
    output_schema = "rest binary, n_words long, n_removed long"
    deduplicated = with_kernel(
        joined,
        _remove_intervals_batch,
        output_schema,
        sanitised_text().cast("binary"),
        col("removed"),
    )
    row = col("row").withField("text", coalesce(col("rest").cast("string"), "text"))
    for name in ("n_words", "n_removed", "removed"):
        row = row.withField(name, col(name))
    return deduplicated.select(row.alias("row")).select("row.*")


def _choose_key_and_num_buckets(docs: DataFrame) -> tuple[Column, int]:
    """Return the key that identifies a text and the number of buckets for the windows.

    `variant` holds a hash of the text only when `doc_id` has duplicates or nulls, which avoids
    shuffling that hash with every window when the id alone is enough.
    """
    sizes = docs.select("doc_id", octet_length("text").alias("bytes"))
    num_rows, num_ids, total_bytes = sizes.agg(
        count("*"), count_distinct("doc_id"), F.sum("bytes")
    ).first()
    doc_id = coalesce(col("doc_id").cast("long"), lit(_MAX_DOC_ID))
    variant = lit(0).cast("long") if num_ids == num_rows else xxhash64("text")
    min_buckets = math.ceil((total_bytes or 0) / _TEXT_BYTES_PER_BUCKET)
    num_buckets = max(get_shuffle_partitions(docs.sparkSession), min_buckets)
    return struct(doc_id.alias("doc_id"), variant.alias("variant")), num_buckets


def _removal_intervals(
    texts: DataFrame, window_words: int, router: Router
) -> DataFrame:
    def forward_windows(
        source: int, unresolved: Windows, resolved: Windows
    ) -> pa.Table:
        batches = [
            *_combine_and_route(unresolved, source, router),
            router.deal(resolved, source),
        ]
        return pa.Table.from_batches(batches)

    def resolve_duplicates(
        source: int, unresolved: Windows, resolved: Windows
    ) -> pa.Table:
        duplicates = unresolved.take(_has_earlier_duplicate(unresolved))
        return pa.Table.from_batches(
            [
                _route_to_document(windows, source, router)
                for windows in (resolved, duplicates)
            ]
        )

    def merge_windows(source: int, unresolved: Windows, resolved: Windows) -> pa.Table:
        return _merged(_windows_to_remove(resolved), window_words)

    route_batch = partial(_route_windows, window_words=window_words, router=router)
    duplicate_blocks = router.gather(
        map_batches(texts, route_batch, BLOCK_SCHEMA),
        forward_windows,
        resolve_duplicates,
        BLOCK_SCHEMA,
    )
    return router.gather(
        duplicate_blocks, forward_windows, merge_windows, _INTERVALS_SCHEMA
    )


def _route_windows(
    batch: pa.RecordBatch, window_words: int, router: Router
) -> Iterator[pa.RecordBatch]:
    """Route a batch's windows: within-document repeats by document, and the rest by hash."""
    keys = np.stack([batch[name].to_numpy() for name in ("doc_id", "variant")])
    (doc_ids, variants), unique_idx = np.unique(keys, axis=1, return_index=True)
    rows, starts, (hashes, routes) = _hash_windows(
        batch["text"].take(unique_idx), window_words
    )
    windows = Windows(
        doc_ids[rows],
        variants[rows],
        starts,
        _first_occurrence_lags(rows, hashes),
        hashes,
        routes,
    )
    repeats = windows.take(windows.lag > 0)
    windows = windows.take(windows.lag == 0)
    source = xxhash.xxh32_intdigest(keys.tobytes())
    return itertools.chain(
        [_route_to_document(repeats, source, router)],
        _combine_and_route(windows, source, router),
    )


def _combine_and_route(
    windows: Windows, source: int, router: Router
) -> Iterator[pa.RecordBatch]:
    """Route locally detected duplicates to their documents, and the remaining windows by hash.

    This map-side combine runs before every shuffle, so very common passages cannot skew a bucket.
    """
    is_duplicate = _has_earlier_duplicate(windows)
    yield router.deal(windows.take(~is_duplicate), source)
    yield _route_to_document(windows.take(is_duplicate), source, router)


def _hash_windows(
    texts: pa.Array, size: int
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return the row index, starting word index and two hashes of each window in the texts."""
    parts = pc.ascii_split_whitespace(texts)
    is_word = pc.not_equal(parts.flatten(), "")
    rows = pc.list_parent_indices(parts).filter(is_word).to_numpy()
    tokens = parts.flatten().filter(is_word).cast(pa.binary()).dictionary_encode()
    digests = b"".join(map(xxhash.xxh3_128_digest, to_python_values(tokens.dictionary)))
    word_hashes = np.frombuffer(digests, np.uint64).reshape(-1, 2).T
    starts = np.flatnonzero(rows[: max(len(rows) - size + 1, 0)] == rows[size - 1 :])
    row_offsets = np.searchsorted(rows, np.arange(len(texts)))
    hashes = [
        _rolling_hash(vocab_hashes[tokens.indices.to_numpy()], starts, size)
        for vocab_hashes in word_hashes
    ]
    return rows[starts], starts - row_offsets[rows[starts]], hashes


def _rolling_hash(values: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """Compute the Rabin-Karp hash of the `size` values at each start index, using prefix sums."""
    if size > _MAX_DEGREE:
        chunk_hashes = _rolling_hash(
            values, np.arange(len(values) - _MAX_DEGREE + 1), _MAX_DEGREE
        )
        chained = np.zeros(len(starts), np.uint64)
        for offset in [*range(0, size - _MAX_DEGREE, _MAX_DEGREE), size - _MAX_DEGREE]:
            chained = (chained ^ chained >> 32) * _HASH_BASE + chunk_hashes[
                starts + offset
            ].view(np.uint64)
        return chained.view(np.int64)
    powers = np.cumprod(np.full(len(values), _HASH_BASE, np.uint64))
    prefixes = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers, out=prefixes[1:])
    inverse_powers = np.cumprod(
        np.full(len(values), pow(_HASH_BASE, -1, 2**64), np.uint64)
    )
    return ((prefixes[starts + size] - prefixes[starts]) * inverse_powers[starts]).view(
        np.int64
    )


def _first_occurrence_lags(rows: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return each window's offset from its first occurrence in the same text.

    The windows must be ordered by text and position.
    """
    order = np.argsort(hashes, kind="stable")
    is_group_start = run_starts(hashes[order], rows[order])
    lags = np.empty_like(order)
    lags[order] = order - order[is_group_start][is_group_start.cumsum() - 1]
    return lags


def _has_earlier_duplicate(windows: Windows) -> np.ndarray:
    """Return a mask of the windows whose hash also occurs with a lower `doc_id`."""
    order = np.argsort(windows.hash)
    starts = np.flatnonzero(run_starts(windows.hash[order]))
    counts = np.diff(starts, append=len(order))
    doc_ids = windows.doc_id[order]
    is_duplicate = np.empty(len(order), bool)
    is_duplicate[order] = doc_ids > np.repeat(
        np.minimum.reduceat(doc_ids, starts), counts
    )
    return is_duplicate


def _route_to_document(
    resolved: Windows, source: int, router: Router
) -> pa.RecordBatch:
    """Drop the hashes of resolved windows and route them to their document's bucket."""
    doc_hashes = (resolved.doc_id ^ resolved.variant).view(np.uint64) * _HASH_BASE >> 32
    rekeyed = resolved._replace(hash=None, route=doc_hashes.view(np.int64))
    return router.deal(rekeyed, source)


def _windows_to_remove(resolved: Windows) -> Windows:
    """Return the cross-document duplicates (lag 0) and their within-document repeats."""
    first_starts = resolved.start - resolved.lag
    order = np.lexsort([resolved.lag, first_starts, resolved.variant, resolved.doc_id])
    is_group_start = run_starts(
        resolved.doc_id[order], resolved.variant[order], first_starts[order]
    )
    is_duplicate_group = resolved.lag[order[is_group_start]] == 0
    return resolved.take(order[is_duplicate_group[is_group_start.cumsum() - 1]])


def _merged(windows: Windows, window_words: int) -> pa.Table:
    """Merge each document's overlapping or adjacent windows into maximal word intervals."""
    windows = windows.take(np.lexsort([windows.start, windows.variant, windows.doc_id]))
    is_start = run_starts(windows.doc_id, windows.variant)
    is_start[1:] |= np.diff(windows.start) > window_words
    first_windows = windows.take(is_start)
    ends = windows.start[np.roll(is_start, -1)] + window_words
    bounds = [first_windows.start.astype(np.int32), ends.astype(np.int32)]
    intervals = pa.StructArray.from_arrays(bounds, ["start", "end"])
    doc_offsets = np.flatnonzero(
        run_starts(first_windows.doc_id, first_windows.variant)
    )
    removed = pa.ListArray.from_arrays(
        np.append(doc_offsets, len(ends)).astype(np.int32), intervals
    )
    doc_keys = first_windows.take(doc_offsets)
    return pa.table(
        {"doc_id": doc_keys.doc_id, "variant": doc_keys.variant, "removed": removed}
    )


def _remove_intervals_batch(texts: pa.Array, removed: pa.Array) -> list:
    return list(
        zip(*map(_remove_intervals, to_python_values(texts), removed.to_pylist()))
    )


def _remove_intervals(
    text: bytes, intervals: list[dict[str, int]]
) -> tuple[bytes | None, int, int]:
    """Return the remaining text (None if unchanged), original word count and removed word count."""
    data = np.frombuffer(b" " + text + b" ", np.uint8)
    is_whitespace = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    word_bounds = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1])
    starts, ends = word_bounds[::2], word_bounds[1::2]
    if not intervals:
        return None, len(starts), 0
    segments, cursor = [], 0
    for start, end in ((interval["start"], interval["end"]) for interval in intervals):
        # Also remove the whitespace after the interval, or before it if it ends the text.
        if end < len(starts):
            segments.append(text[cursor : starts[start]])
            cursor = starts[end]
        else:
            segments.append(text[cursor : ends[start - 1] if start else 0])
            cursor = len(text)
    num_removed = sum(interval["end"] - interval["start"] for interval in intervals)
    return b"".join([*segments, text[cursor:]]), len(starts), num_removed
