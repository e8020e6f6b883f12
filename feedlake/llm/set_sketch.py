"""Compute SetSketch registers (Ertl, 2021) over a text's set of word shingles.

Each shingle has an exponentially distributed value per register. A register stores only the minimum
value, quantized to a level on a clipped logarithmic scale so that it fits in two bytes. The maximum
of two levels is the level of the union, which makes sketches mergeable. The probability that two
levels are equal approximates the Jaccard similarity, which makes sketches locality-sensitive.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    collect_list,
    concat,
    explode,
    lit,
    octet_length,
    sequence,
    sort_array,
    struct,
    substring,
)

from feedlake.llm.kernels import (
    flatten_bytes,
    to_python_values,
    run_starts,
    sanitised_text,
    with_kernel,
)

# Big-endian, so that comparing registers as bytes matches comparing their levels.
REGISTER_TYPE = np.dtype(">u2")
SHINGLE_TYPE = np.dtype("<u8")

# With this base and rate, 16 bits hold the levels of any set of up to 10^18 elements.
_BASE, _RATE, _TOP_LEVEL = 1.001, 20.0, 2**16 - 1
_SETS_PER_CHUNK = 128
_VALUES_PER_CHUNK = 2**15
_BISECTION_STEPS = 12
# The increment and the two multipliers of the SplitMix64 generator.
_STRIDE, _FIRST_MIX, _SECOND_MIX = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


@dataclass(frozen=True)
class Sketcher:
    """Builds `num_registers` registers from a text's distinct `shingle_words`-word shingles.

    Text is split on ASCII whitespace, with A-Z lower-cased. A text shorter than one shingle yields
    a single shingle. A null text or one without words yields the empty set (all-zero registers).
    """

    shingle_words: int = 5
    num_registers: int = 384

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.num_registers) < 1:
            raise ValueError(
                "a shingle has at least one word, and a sketch one register"
            )

    def shingle_sets(self, texts: pa.StringArray) -> list[np.ndarray]:
        """Return the 64-bit hashes of each text's distinct shingles, in ascending order."""
        words, num_words = _word_hashes(texts)
        counts = np.maximum(num_words - self.shingle_words + 1, num_words > 0)
        skipped = np.cumsum(num_words - counts) - (num_words - counts)
        starts = np.arange(counts.sum()) + np.repeat(skipped, counts)
        ends = np.repeat(np.cumsum(num_words), counts)
        hashes = np.zeros(len(starts), SHINGLE_TYPE)
        for offset in range(self.shingle_words):
            next_hashes = _mix_bits(hashes + words.take(starts + offset, mode="clip"))
            hashes = np.where(starts + offset < ends, next_hashes, hashes)
        sorted_hashes = map(np.sort, np.split(hashes, np.cumsum(counts))[:-1])
        return [text_hashes[run_starts(text_hashes)] for text_hashes in sorted_hashes]

    def registers(self, sets: list[np.ndarray]) -> Iterator[np.ndarray]:
        """Yield the registers for each set of hashes."""
        for start in range(0, len(sets), _SETS_PER_CHUNK):
            minima = _register_minima(
                sets[start : start + _SETS_PER_CHUNK], self.num_registers
            )
            levels = np.floor(1 - np.log(minima) / np.log(_BASE))
            yield from levels.clip(0, _TOP_LEVEL).astype(REGISTER_TYPE)


def with_set_sketch(
    docs: DataFrame, sketcher: Sketcher = Sketcher(), with_shingles: bool = False
) -> DataFrame:
    """Add `n_shingles`, a 128-bit `set_digest` and packed `registers`, computed on the full text.

    If `with_shingles` is true, also add the packed shingle hashes as `shingles`. Rows are processed
    independently, so duplicate rows are preserved and empty input gives empty output.
    """

    def kernel(texts: pa.Array) -> list:
        sets = sketcher.shingle_sets(texts)
        packed = [hashes.tobytes() for hashes in sets]
        registers = [sketch.tobytes() for sketch in sketcher.registers(sets)]
        columns = [
            list(map(len, sets)),
            list(map(xxhash.xxh3_128_digest, packed)),
            registers,
        ]
        return [*columns, packed] if with_shingles else columns

    schema = "n_shingles long, set_digest binary, registers binary"
    return with_kernel(
        docs, kernel, schema + ", shingles binary" * with_shingles, sanitised_text()
    )


def merge_sketches(sketches: DataFrame, *group_cols: str) -> DataFrame:
    """Group by `group_cols` and return the `registers` of the union of each group's sets."""
    width = REGISTER_TYPE.itemsize
    positions = explode(sequence(lit(1), octet_length("registers"), lit(width)))
    exploded = sketches.select(
        struct(*group_cols).alias("key"), "registers", positions.alias("place")
    )
    max_level = F.max(substring("registers", col("place"), width)).alias("level")
    merged = exploded.groupBy("key", "place").agg(max_level)
    ordered_levels = sort_array(collect_list(struct("place", "level")))["level"]
    packed = aggregate(ordered_levels, lit(b""), lambda acc, level: concat(acc, level))
    return (
        merged.groupBy("key")
        .agg(packed.alias("registers"))
        .select("key.*", "registers")
    )


def estimated_jaccard(one: Column | str, other: Column | str) -> Column:
    """Return the maximum-likelihood Jaccard similarity of two sketches; 0 if either set is empty."""

    @arrow_udf("double")
    def estimate(left: pa.Array, right: pa.Array) -> pa.Array:
        levels = unpack_registers(left), unpack_registers(right)
        similarity = JointLikelihood(*levels, *map(estimated_sizes, levels)).likeliest()
        return pa.array(similarity * (levels[0].any(axis=1) & levels[1].any(axis=1)))

    return estimate(one, other)


def unpack_registers(packed: pa.Array) -> np.ndarray:
    """Unpack non-null packed registers into a matrix with one row of levels per sketch."""
    return (
        flatten_bytes(packed)[0]
        .view(REGISTER_TYPE)
        .reshape(len(packed), -1)
        .astype(np.uint16)
    )


def estimated_sizes(levels: np.ndarray) -> np.ndarray:
    """Estimate the set cardinality for each row of levels."""
    mean_minimum = (_BASE ** -levels.astype(np.float64)).mean(axis=1)
    return (1 - 1 / _BASE) / (_RATE * np.log(_BASE) * mean_minimum)


class JointLikelihood:
    """Likelihood of a Jaccard similarity, given pairs of sketches with known set sizes.

    A register is higher in one sketch when its minimum comes from an element outside the other set.
    The counts of higher, lower and equal registers are therefore multinomial, and carry more
    information than the count of equal registers alone.
    """

    def __init__(
        self,
        one: np.ndarray,
        other: np.ndarray,
        one_size: np.ndarray,
        other_size: np.ndarray,
    ):
        self._unequal = np.stack(
            [(one > other).sum(axis=-1), (one < other).sum(axis=-1)]
        )
        self._equal = one.shape[-1] - self._unequal.sum(axis=0)
        self._shares = np.stack(np.broadcast_arrays(one_size, other_size)) / (
            one_size + other_size
        )
        self._highest = self._shares.min(axis=0) / self._shares.max(axis=0)

    def log_at(self, similarity: np.ndarray | float) -> np.ndarray:
        """Return the log-likelihood of `similarity`, which must be feasible for the set sizes."""
        p_unequal, p_equal = self._chances(similarity)
        return (self._unequal * np.log(p_unequal)).sum(axis=0) + self._equal * np.log(
            p_equal
        )

    def likeliest(self) -> np.ndarray:
        """Find the maximum-likelihood similarities by bisection on a concave function's slope."""
        low = np.zeros_like(self._highest)
        high = self._highest
        for _ in range(_BISECTION_STEPS):
            mid = (low + high) / 2
            p_unequal, p_equal = self._chances(mid)
            weights = self._shares[::-1] * _BASE**p_unequal
            is_rising = (
                weights * (self._equal / p_equal - self._unequal / p_unequal)
            ).sum(axis=0) > 0
            low = np.where(is_rising, mid, low)
            high = np.where(is_rising, high, mid)
        return (low + high) / 2

    def _chances(self, similarity: np.ndarray | float) -> tuple[np.ndarray, np.ndarray]:
        """Return the probabilities that the first sketch's register is (higher, lower) and equal."""
        set_difference = self._shares - self._shares[::-1] * similarity
        p_unequal = np.maximum(
            -np.log1p(set_difference * (1 / _BASE - 1)) / np.log(_BASE), 1e-12
        )
        return p_unequal, np.maximum(1 - p_unequal.sum(axis=0), 1e-12)


def _word_hashes(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of all word hashes, and the word count of each text."""
    tokenized = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = tokenized.flatten().cast(pa.binary())
    is_word = pc.binary_length(words).to_numpy() > 0
    encoded = words.dictionary_encode()
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, to_python_values(encoded.dictionary)), "u8"
    )
    text_indices = pc.list_parent_indices(tokenized).to_numpy()[is_word]
    return hashes[encoded.indices.to_numpy()[is_word]], np.bincount(
        text_indices, minlength=len(texts)
    )


def _register_minima(sets: list[np.ndarray], num_registers: int) -> np.ndarray:
    """Return each set's minimum value per register, or infinity for an empty set.

    Each element draws ascending values with exponentially distributed gaps and assigns each to a
    random register. It stops once a value exceeds all of its set's minima, so in a large set most
    elements draw only one value.
    """
    minima = np.full((len(sets), num_registers), np.inf)
    states = np.concatenate(sets)
    set_indices = np.repeat(np.arange(len(sets)), list(map(len, sets)))
    last_values = np.zeros(len(states))
    while len(states):
        num_draws = min(max(_VALUES_PER_CHUNK // len(states), 1), num_registers)
        counters = (
            states + np.arange(1, num_draws + 1, dtype=np.uint64)[:, None] * _STRIDE
        )
        bits = _mix_bits(counters).view(np.int64)
        gaps = np.log(((bits & 2**40 - 1) + 0.5) / 2**40) / (-_RATE * num_registers)
        gaps[0] += last_values
        values = np.cumsum(gaps, axis=0)
        flat_indices = set_indices * num_registers + (
            (bits >> 40 & 2**24 - 1) * num_registers >> 24
        )
        np.minimum.at(minima.ravel(), flat_indices.ravel(), values.ravel())
        active = values[-1] < minima.max(axis=1)[set_indices]
        states = counters[-1][active]
        set_indices = set_indices[active]
        last_values = values[-1][active]
    return minima


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> 30) * _FIRST_MIX
    values = (values ^ values >> 27) * _SECOND_MIX
    return values ^ values >> 31
