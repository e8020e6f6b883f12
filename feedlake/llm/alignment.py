"""Align two tokenizers over a corpus, to transfer labels or logits from one to the other.

Both encode the whole text with a leading space. Tokens are split into *groups* at the byte offsets
where both have a token boundary. A text has no tokens if it is null, empty, or does not round-trip
byte for byte through both tokenizers. Every row counts as a document, including duplicates, and no
id is needed. Empty input produces no rows.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, length, lit, sha2, unhex

from feedlake.llm.frames import left_join_lookup
from feedlake.llm.incidence import SEPARATORS, Alignment, LinkKind, align
from feedlake.llm.kernels import (
    map_batches,
    cache_per_worker,
    sanitised_text,
    with_kernel,
)
from feedlake.llm.vocabularies import Vocabulary
from feedlake.operators.bounds import broadcast_limit
from feedlake.operators.joins import salted_join
from feedlake.sources.scratch import materialize

_SUMMARY_SCHEMA = (
    "n_a long, n_b long, n_groups long, n_group_links long, groups string, n_links long"
)
_SUPPORT_COLUMNS = ("n_best", "count_sum")
_PAIR_BYTES = 24

# Maps encoded id pairs to one row per metric. Each metric is summed over a text's links.
_Scorer = Callable[[np.ndarray], np.ndarray]


def with_alignment(docs: DataFrame, a: Vocabulary, b: Vocabulary) -> DataFrame:
    """Add each text's `groups`, formatted as the ids `a1,a2|b1;a3|b2,b3`, and summary counts.

    The counts are `n_a` and `n_b` (tokens), `n_groups`, `n_links` (overlaps) and `n_group_links`.
    """
    return _with_summary(docs, a, b, None)


def get_token_links(
    docs: DataFrame, a: Vocabulary, b: Vocabulary, kind: LinkKind = LinkKind.OVERLAP
) -> DataFrame:
    """Return one row per link: `doc_id`, both tokens' zero-based positions and ids, and `weight`.

    The weight is the number of bytes that the tokens share, or 1 for a group link.
    """
    names = ["doc_id", "a_place", "b_place", "a_id", "b_id", "weight"]

    def kernel(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for block in align(batch["text"], a, b):
            for text_idx, a_idx, b_idx, weight in block.links(kind):
                doc_ids = batch["doc_id"].take(block.first_text + text_idx)
                positions = (
                    a_idx - block.a.bounds[text_idx],
                    b_idx - block.b.bounds[text_idx],
                )
                ids = block.a.ids[a_idx], block.b.ids[b_idx]
                yield pa.record_batch([doc_ids, *positions, *ids, weight], names)

    texts = docs.select("doc_id", sanitised_text().alias("text"))
    schema = ", ".join(
        [f"doc_id {texts.dtypes[0][1]}", *(f"{name} long" for name in names[1:])]
    )
    return map_batches(texts, kernel, schema)


def count_id_pairs(
    docs: DataFrame, a: Vocabulary, b: Vocabulary, kind: LinkKind = LinkKind.OVERLAP
) -> DataFrame:
    """Return each linked (`a_id`, `b_id`) pair with its document frequency, `num_docs`.

    `is_best` flags the pairs with the highest count for their `a_id`, including ties. Counts are
    pre-aggregated per batch before the shuffle, so frequent pairs do not cause skew.
    """

    def kernel(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        block_pairs = [
            _count_block_pairs(block, a, b, kind)[1]
            for block in align(batch["text"], a, b)
        ]
        yield pa.record_batch(
            list(np.unique_counts(np.concatenate(block_pairs))), ["pair", "num_docs"]
        )

    texts = docs.select(sanitised_text().alias("text"))
    ids = expr(f"pair div {b.size}").alias("a_id"), (col("pair") % b.size).alias("b_id")
    partial_counts = map_batches(texts, kernel, "pair long, num_docs long")
    counts = partial_counts.groupBy(*ids).agg(F.sum("num_docs").alias("num_docs"))
    # Each window partition is bounded by the size of the other vocabulary.
    max_count = F.max("num_docs").over(Window.partitionBy("a_id"))
    return counts.withColumn("is_best", col("num_docs") == max_count)


def with_link_support(
    docs: DataFrame, a: Vocabulary, b: Vocabulary, pairs: DataFrame | None = None
) -> DataFrame:
    """Add the `with_alignment` columns, plus support metrics for the text's overlap links.

    `n_best` counts the links whose pair has `is_best`, and `count_sum` sums `num_docs` over all
    links. `pairs` comes from `count_id_pairs`, by default on `docs`; missing pairs count as zero.
    The most frequent pairs are broadcast, up to the broadcast limit. They account for nearly all
    links, so only the remaining links are shuffled for the join with the rare pairs.
    """
    spark = docs.sparkSession
    pairs = (count_id_pairs(docs, a, b) if pairs is None else pairs).select(
        (col("a_id").cast("long") * b.size + col("b_id")).alias("pair"),
        col("is_best").cast("long").alias("n_best"),
        col("num_docs").alias("count_sum"),
    )
    pairs = materialize(pairs, "id-pairs")
    threshold = _find_count_threshold(pairs, broadcast_limit(spark) // _PAIR_BYTES)
    common = pairs.filter(col("count_sum") >= threshold).toArrow()
    get_scorer = cache_per_worker(
        spark, _build_scorer, *(column.to_numpy() for column in common.columns)
    )
    if not threshold:
        return _with_summary(docs, a, b, get_scorer)
    joined = _with_rare_support(
        docs, a, b, get_scorer, pairs.filter(col("count_sum") < threshold)
    )
    return _with_summary(joined, a, b, get_scorer, *map(col, _SUPPORT_COLUMNS))


def _find_count_threshold(pairs: DataFrame, capacity: int) -> int:
    """Return the lowest power-of-two count reached by at most `capacity` pairs; 0 if all fit."""
    histogram = pairs.groupBy(length(F.bin("count_sum"))).count().collect()
    for num_bits, num_pairs in sorted(histogram, reverse=True):
        capacity -= num_pairs
        if capacity < 0:
            return 2**num_bits
    return 0


def _with_summary(
    docs: DataFrame,
    a: Vocabulary,
    b: Vocabulary,
    get_scorer: Callable[[], _Scorer] | None,
    *rare_support: Column,
) -> DataFrame:
    """Add `_SUMMARY_SCHEMA` columns and, with a scorer, `_SUPPORT_COLUMNS` including `rare_support`."""
    get_id_strings = cache_per_worker(
        docs.sparkSession, _build_id_strings, max(a.size, b.size)
    )
    support_cols = _SUPPORT_COLUMNS if get_scorer else ()

    def summarise_block(block: Alignment) -> list[pa.Array]:
        totals = np.zeros((1 + len(support_cols), len(block)), np.int64)
        for text_idx, a_idx, b_idx, _ in block.links(LinkKind.OVERLAP):
            metrics = (
                get_scorer()(block.a.ids[a_idx] * b.size + block.b.ids[b_idx])
                if get_scorer
                else ()
            )
            for total, metric in zip(totals, [1, *metrics]):
                np.add.at(total, text_idx, metric)
        token_counts = np.diff(block.a.bounds), np.diff(block.b.bounds)
        groups = (
            block.num_groups(),
            block.num_group_links(),
            block.listings(get_id_strings()),
        )
        return list(map(pa.array, [*token_counts, *groups, *totals]))

    def kernel(texts: pa.Array, *rare_totals: pa.Array) -> list:
        columns = [
            pa.concat_arrays(column)
            for column in zip(*map(summarise_block, align(texts, a, b)))
        ]
        for i, rare_total in enumerate(rare_totals, -len(rare_totals)):
            columns[i] = pc.add(columns[i], rare_total)
        return columns

    schema = ", ".join([_SUMMARY_SCHEMA, *(f"{name} long" for name in support_cols)])
    return with_kernel(docs, kernel, schema, sanitised_text(), *rare_support)


def _with_rare_support(
    docs: DataFrame,
    a: Vocabulary,
    b: Vocabulary,
    get_scorer: Callable[[], _Scorer],
    pairs: DataFrame,
) -> DataFrame:
    """Add `_SUPPORT_COLUMNS` for links missing from the scorer, using a salted join to `pairs`."""

    def kernel(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for block in align(batch["text"], a, b):
            text_idx, pair_ids, counts = _count_block_pairs(
                block, a, b, LinkKind.OVERLAP
            )
            is_rare = ~get_scorer()(pair_ids).any(axis=0)
            keys = batch["key"].take(block.first_text + text_idx[is_rare])
            yield pa.record_batch(
                {"key": keys, "pair": pair_ids[is_rare], "times": counts[is_rare]}
            )

    text_hash = unhex(sha2(sanitised_text(), 256))
    texts = docs.select(text_hash.alias("key"), sanitised_text().alias("text"))
    rare_links = map_batches(texts, kernel, "key binary, pair long, times long")
    rare_links = materialize(rare_links.distinct(), "rare-links")
    sums = (F.sum(col("times") * col(name)).alias(name) for name in _SUPPORT_COLUMNS)
    support = materialize(
        salted_join(rare_links, pairs, "pair").groupBy("key").agg(*sums), "support"
    )
    row = col("row")
    for name in _SUPPORT_COLUMNS:
        row = row.withField(name, coalesce(name, lit(0)))
    return (
        left_join_lookup(docs, text_hash, support)
        .select(row.alias("row"))
        .select("row.*")
    )


def _count_block_pairs(
    block: Alignment, a: Vocabulary, b: Vocabulary, kind: LinkKind
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, encoded id pair and link count for each (text, pair) in a block."""
    keys = counts = np.zeros(0, np.int64)
    for text_idx, a_idx, b_idx, _ in block.links(kind):
        key_counts = np.unique_counts(
            (text_idx * a.size + block.a.ids[a_idx]) * b.size + block.b.ids[b_idx]
        )
        if len(keys):
            merged, inverse = np.unique_inverse(
                np.concatenate([keys, key_counts.values])
            )
            key_counts = merged, np.bincount(
                inverse, np.append(counts, key_counts.counts)
            ).astype(np.int64)
        keys, counts = key_counts
    return *np.divmod(keys, a.size * b.size), counts


def _build_scorer(pairs: np.ndarray, *figures: np.ndarray) -> _Scorer:
    order = np.argsort(pairs)
    # The last entry is a sentinel for all unknown pairs.
    sorted_pairs = np.append(pairs[order], np.iinfo(np.int64).max)
    table = np.pad(np.stack(figures)[:, order], ((0, 0), (0, 1)))

    def score(pair_ids: np.ndarray) -> np.ndarray:
        encoded = pa.array(pair_ids).dictionary_encode()
        distinct = encoded.dictionary.to_numpy()
        positions = np.searchsorted(sorted_pairs, distinct)
        positions[sorted_pairs[positions] != distinct] = len(pairs)
        return table[:, positions].take(encoded.indices.to_numpy(), axis=1)

    return score


def _build_id_strings(size: int) -> pa.BinaryArray:
    return pa.array(
        [f"{token_id}{sep}" for token_id in range(size) for sep in SEPARATORS],
        pa.binary(),
    )
