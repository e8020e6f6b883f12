"""Packing tokenised documents into training sequences by best-two-fit (Friesen and Langston, 1991).

Pieces of equal length are interchangeable, so packing is planned on the length histogram, which has
at most `capacity` entries regardless of corpus size. Spark then ranks the pieces within each length
and joins them to their slots. The result is equivalent to one sequential run over all pieces.
"""

import itertools
import json
import math
import os
from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    from_json,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)
from tokenizers import Tokenizer

from feedlake.llm.kernels import (
    map_batches,
    cache_per_worker,
    to_python_values,
    sanitised_text,
)
from feedlake.llm.token_cache import ID_TYPE, CachedPartEncoder, packed
from feedlake.sources.filesystem import FileSystem
from feedlake.sources.scratch import materialize

CAPACITY = 2_048

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "num_pieces",
    "copies",
    "first_sequence",
    "first_offset",
)
_PARTS_PER_CALL = 64


def split_into_pieces(
    docs_df: DataFrame,
    tokenizer_path: str,
    capacity: int = CAPACITY,
    eos_token_id: int = 0,
) -> DataFrame:
    """Tokenise documents into pieces with `doc_id`, `piece`, `start`, `length` and packed `ids`.

    Each document is encoded using the `tokenizers` file, with `eos_token_id` appended. Only
    documents longer than `capacity` are split; the first piece may be short and the rest are full.
    A null text is treated as empty and yields a single one-token piece. Duplicate rows and rows
    with a null `doc_id` are processed like any other.
    """
    if capacity < 1:
        raise ValueError("a sequence holds at least one token")
    spark = docs_df.sparkSession
    definition = FileSystem(spark, tokenizer_path).read_text(tokenizer_path)
    get_encoder = cache_per_worker(spark, part_encoder, definition)
    eos_bytes = packed([eos_token_id])
    bytes_per_id = ID_TYPE.itemsize

    def split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        pieces = []
        for row_index, encoded in enumerate(
            to_python_values(get_encoder().encode(batch["text"]))
        ):
            ids = encoded + eos_bytes
            ends = range(len(ids) // bytes_per_id, 0, -capacity)[::-1]
            for piece_index, (start, end) in enumerate(itertools.pairwise([0, *ends])):
                piece_bytes = ids[start * bytes_per_id : end * bytes_per_id]
                pieces.append((row_index, piece_index, start, end - start, piece_bytes))
        row_indices, piece_indices, *other_columns = map(list, zip(*pieces))
        columns = [
            batch["doc_id"].take(row_indices),
            pa.array(piece_indices, pa.int32()),
            *other_columns,
        ]
        yield pa.record_batch(columns, ["doc_id", "piece", "start", "length", "ids"])

    texts_df = docs_df.select(
        col("doc_id").cast("long"), sanitised_text().alias("text")
    )
    return map_batches(texts_df, split_batch, _PIECE_SCHEMA)


def pack_pieces(pieces_df: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Assign each piece a 0-based `sequence_id` and `offset` within that sequence, with no gaps.

    Only `length` is used; it must be between 1 and `capacity`. The number of sequences and the
    lengths packed into each depend only on the input lengths. Pieces of equal length are assigned
    to slots in arbitrary order. Empty input gives empty output.
    """
    length = col("length").cast("long")
    staged_df = pieces_df.select(
        when(length.between(1, capacity), length).alias("length"),
        monotonically_increasing_id().alias("serial"),
        struct("*").alias("row"),
    )
    staged_df = materialize(staged_df, "pieces")
    histogram = dict(staged_df.groupBy("length").count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]:,} pieces have no length between 1 and {capacity}"
        )
    slots_df = pieces_df.sparkSession.createDataFrame(_plan_slots(histogram, capacity))
    slot_index = col("rank") - col("first_rank")
    assigned_df = _rank_within_length(staged_df, histogram, capacity).join(
        broadcast(slots_df), "length"
    )
    assigned_df = assigned_df.filter(
        (slot_index >= 0) & (slot_index < col("num_pieces"))
    ).withColumn("turn", slot_index)
    row = col("row").withField("sequence_id", expr("first_sequence + turn div copies"))
    row = row.withField("offset", expr("first_offset + turn % copies * length"))
    return assigned_df.select(row.alias("row")).select("row.*")


def assemble_sequences(assigned_df: DataFrame) -> DataFrame:
    """Concatenate packed `ids` per `sequence_id` in offset order, with `doc_ids` and `offsets`."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    sequences_df = assigned_df.groupBy("sequence_id").agg(pieces)
    return sequences_df.select(
        "sequence_id", ids, "pieces.doc_id", "pieces.offset"
    ).toDF("sequence_id", "ids", "doc_ids", "offsets")


def best_two_fit(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield each packing pattern (piece counts by length) and how many consecutive bins use it.

    Each bin is filled greedily, longest piece first. If it holds more than one piece, the shortest
    is then replaced by the best-fitting pair of unpacked pieces, provided their total is longer.
    """
    remaining = np.zeros(capacity + 1, np.int64)
    remaining[list(histogram)] = list(histogram.values())
    while remaining.any():
        greedy, free_space = _greedy_fill(remaining, capacity)
        pattern = greedy
        if free_space and greedy.total() > 1:
            unpacked = remaining.copy()
            unpacked[list(greedy)] -= list(greedy.values())
            shortest = min(greedy)
            if sum(pair := _find_best_pair(unpacked, free_space + shortest)) > shortest:
                pattern = greedy - Counter([shortest]) + Counter(pair)
        required = greedy | pattern
        num_bins = min(
            (remaining[length] - required[length]) // copies + 1
            for length, copies in pattern.items()
        )
        remaining[list(pattern)] -= num_bins * np.array(list(pattern.values()))
        yield pattern, int(num_bins)


def _greedy_fill(remaining: np.ndarray, capacity: int) -> tuple[Counter, int]:
    pattern = Counter()
    free_space = capacity
    max_length = capacity
    while len(
        candidates := np.flatnonzero(remaining[: min(free_space, max_length) + 1])
    ):
        length = int(candidates[-1])
        pattern[length] = min(int(remaining[length]), free_space // length)
        free_space = free_space - pattern[length] * length
        max_length = length - 1
    return pattern, free_space


def _find_best_pair(unpacked: np.ndarray, free_space: int) -> tuple[int, ...]:
    """Return the two lengths with the largest sum within `free_space`, or `()` if no pair fits.

    Ties are broken in favour of the most balanced pair.
    """
    lengths = np.repeat(
        np.arange(free_space + 1), np.minimum(unpacked[: free_space + 1], 2)
    )
    partner_indices = np.searchsorted(lengths, free_space - lengths, side="right") - 1
    candidates = np.flatnonzero(partner_indices > np.arange(len(lengths)))[::-1]
    if not len(candidates):
        return ()
    best_index = candidates[
        np.argmax(lengths[candidates] + lengths[partner_indices[candidates]])
    ]
    return int(lengths[best_index]), int(lengths[partner_indices[best_index]])


def _plan_slots(histogram: Mapping[int, int], capacity: int) -> pa.Table:
    """Build the slot table, assigning a range of piece ranks per length and run of identical bins.

    A run ends only when one of its lengths is nearly exhausted, so the row count depends on the
    capacity rather than the number of pieces.
    """
    rows, next_rank, first_sequence = [], Counter(), 0
    for pattern, num_bins in best_two_fit(histogram, capacity):
        offset = 0
        for length, copies in sorted(pattern.items(), reverse=True):
            rank_range = next_rank[length], copies * num_bins
            rows.append((length, *rank_range, copies, first_sequence, offset))
            next_rank[length] += copies * num_bins
            offset += copies * length
        first_sequence += num_bins
    columns = np.array(rows, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T
    return pa.table(list(columns), list(_SLOT_COLUMNS))


def _rank_within_length(
    staged_df: DataFrame, histogram: Mapping[int, int], capacity: int
) -> DataFrame:
    """Add a 0-based `rank` among pieces of equal length.

    To avoid skew, the n pieces of each length are salted into about sqrt(n) buckets. This keeps
    window partitions small for both row numbering within buckets and the running total across them.
    """
    buckets_by_length = [
        math.isqrt(histogram.get(length, 1)) for length in range(capacity + 1)
    ]
    num_buckets = from_json(lit(json.dumps(buckets_by_length)), "array<long>")[
        col("length")
    ]
    salted_df = staged_df.withColumn("share", pmod(xxhash64("serial"), num_buckets))
    bucket_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("share")
    ) - col("count")
    offsets_df = (
        salted_df.groupBy("length", "share").count().withColumn("before", bucket_offset)
    )
    rank_in_bucket = (
        row_number().over(Window.partitionBy("length", "share").orderBy("serial")) - 1
    )
    ranked_df = salted_df.withColumn("within", rank_in_bucket).join(
        offsets_df, ["length", "share"]
    )
    return ranked_df.select(
        "length", "row", (col("before") + col("within")).alias("rank")
    )


def part_encoder(definition: str) -> CachedPartEncoder:
    """Build a cached encoder from a `tokenizers` definition.

    Texts are encoded word by word when this gives the same tokens as encoding them whole.
    """
    # Spark already runs a task on every core, so tokenizer threads would only add contention.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_parts(parts: list[bytes]) -> Iterator[bytes]:
        for start in range(0, len(parts), _PARTS_PER_CALL):
            texts = [part.decode() for part in parts[start : start + _PARTS_PER_CALL]]
            for encoding in tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            ):
                yield packed(encoding.ids)

    if _splits_into_words(json.loads(definition)):
        return CachedPartEncoder(_word_boundaries, encode_parts)
    return CachedPartEncoder(lambda data: np.zeros(len(data), bool), encode_parts)


def _splits_into_words(config: dict) -> bool:
    """Check for a standard byte-level tokenizer, where splitting at `_word_boundaries` is safe."""
    expected = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
    crosses_words = any(
        token["lstrip"]
        or token["rstrip"]
        or _word_boundaries(np.frombuffer(token["content"].encode(), np.uint8)).any()
        for token in config["added_tokens"]
    )
    is_standard = expected.items() <= (config["pre_tokenizer"] or {}).items()
    return is_standard and not config["normalizer"] and not crosses_words


def _word_boundaries(data: np.ndarray) -> np.ndarray:
    """Flag each space or line feed after non-whitespace, and each comma or full stop after a-z."""
    padded = np.pad(data, (2, 0))
    prev_byte = padded[1:-1]
    second_prev_byte = padded[:-2]
    # In UTF-8, every non-ASCII whitespace character has one of these as its second-to-last byte.
    maybe_whitespace = np.isin(
        second_prev_byte, (0x80, 0x81, 0x9A, 0xA0, 0xC2), kind="sort"
    )
    after_word = (prev_byte > 0x20) & ((prev_byte < 0x80) | ~maybe_whitespace)
    after_letter = (prev_byte >= ord("a")) & (prev_byte <= ord("z"))
    is_whitespace = (data == 0x20) | (data == 0x0A)
    is_punct = (data == ord(",")) | (data == ord("."))
    return (is_whitespace & after_word) | (is_punct & after_letter)
