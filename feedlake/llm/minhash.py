"""Compact document fingerprints using one-permutation MinHash.

Each shingle is hashed once, and the top bits of the hash select its bin (Li, Owen and Zhang,
2012). Empty bins are filled by optimal densification (Shrivastava, 2017). Only the lowest bits of
each bin's minimum are stored, and comparisons correct for random collisions (Li and König, 2010).
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_min,
    array_position,
    array_repeat,
    bit_count,
    coalesce,
    col,
    concat,
    flatten,
    get,
    lit,
    lower,
    lpad,
    pmod,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from feedlake.llm.expressions import let, total, window_hashes, words
from feedlake.llm.frames import with_fields

_PROBES = 6


@dataclass(frozen=True)
class MinHasher:
    """Computes and compares fingerprints of `bins * bits` bits, packed into an array of longs.

    The defaults use 128 bytes and estimate Jaccard similarity with a standard error under 0.035.
    """

    shingle_words: int = 5
    bins: int = 256
    bits: int = 4

    def __post_init__(self):
        if self.shingle_words < 1 or self.bits not in (1, 2, 4, 8, 16):
            raise ValueError(
                "a shingle has a word at least, and a bin 1, 2, 4, 8 or 16 bits"
            )
        if self.bins.bit_count() != 1 or self.bins * self.bits < 64:
            raise ValueError(
                "the bins must be a power of two, and fill 64 bits at least"
            )

    def fingerprint(self, text: Column) -> Column:
        """Compute the fingerprint of the set of lowercased word shingles in the full text.

        A text shorter than the shingle size is treated as a single shingle. This includes null and
        empty texts, so texts without words match each other and nothing else.
        """
        hashes = let(words(lower(coalesce(text, lit("")))), self._shingle_hashes)
        minima = let(sort_array(hashes), self._bin_minima)
        return let(let(minima, self._densified), self._packed)

    def likeness(self, fingerprint_a: Column, fingerprint_b: Column) -> Column:
        """Estimate Jaccard similarity (0 to 1) from two fingerprints; null if either is null."""
        low_bit_mask = sum(1 << shift for shift in range(0, 64, self.bits))
        low_bit_mask -= (low_bit_mask >> 63) << 64

        def count_differing_bins(left: Column, right: Column) -> Column:
            shifted = (
                shiftrightunsigned(left.bitwiseXOR(right), shift)
                for shift in range(self.bits)
            )
            return bit_count(
                reduce(lambda acc, x: acc.bitwiseOR(x), shifted).bitwiseAND(
                    low_bit_mask
                )
            )

        match_rate = (
            1
            - total(zip_with(fingerprint_a, fingerprint_b, count_differing_bins))
            / self.bins
        )
        collision_prob = 0.5**self.bits
        similarity = (match_rate - collision_prob) / (1 - collision_prob)
        return let(similarity, lambda value: when(value < 0, 0.0).otherwise(value))

    def _shingle_hashes(self, tokens: Column) -> Column:
        is_short = size(tokens) < self.shingle_words
        full_text_hash = array(xxhash64(array_join(tokens, " ")))
        return when(is_short, full_text_hash).otherwise(
            window_hashes(tokens, self.shingle_words)
        )

    def _bin_of(self, value: Column) -> Column:
        """Return the bin index, monotonic in the signed hash so that sorting groups by bin."""
        return (shiftright(value, 65 - self.bins.bit_length()) + self.bins // 2).cast(
            "int"
        )

    def _bin_minima(self, sorted_hashes: Column) -> Column:
        def is_first_in_bin(value: Column, i: Column) -> Column:
            return ~self._bin_of(value).eqNullSafe(
                self._bin_of(get(sorted_hashes, i - 1))
            )

        return F.filter(sorted_hashes, is_first_in_bin)

    def _densified(self, minima: Column) -> Column:
        """Return each bin's minimum, filling empty bins from the first non-empty bin they probe.

        Each bin has its own random probe sequence, shared by all texts. After a few independent
        probes it falls back to a bin-specific permutation of all bins, guaranteeing termination.
        """

        def pad_empty_bins(value: Column, i: Column) -> Column:
            prev_bin = coalesce(self._bin_of(get(minima, i - 1)), lit(-1))
            padding = array_repeat(
                lit(None).cast("long"), self._bin_of(value) - prev_bin - 1
            )
            return concat(padding, array(value))

        def fill_bin(bin_values: Column, bin_index: Column) -> Column:
            probes = (
                pmod(F.hash(bin_index, lit(attempt)), self.bins)
                for attempt in range(_PROBES)
            )
            sort_keys = transform(
                minima, lambda value: xxhash64(bin_index, self._bin_of(value))
            )
            fallback_pos = let(
                sort_keys, lambda keys: array_position(keys, array_min(keys))
            )
            donor = coalesce(
                *(get(bin_values, i) for i in probes), minima[fallback_pos - 1]
            )
            # Rehash the copied value so collisions stay independent across bins sharing a donor.
            return coalesce(get(bin_values, bin_index), xxhash64(donor, bin_index))

        bin_indices = sequence(lit(0), lit(self.bins - 1))
        padded = flatten(transform(minima, pad_empty_bins))
        return let(
            padded, lambda values: transform(bin_indices, lambda i: fill_bin(values, i))
        )

    def _packed(self, values: Column) -> Column:
        bins_per_long = 64 // self.bits

        def append_bits(acc: Column, bin_index: Column) -> Column:
            low_bits = values[bin_index].bitwiseAND((1 << self.bits) - 1)
            return shiftleft(acc, self.bits).bitwiseOR(low_bits)

        def pack(start: Column) -> Column:
            return aggregate(
                sequence(start, start + bins_per_long - 1),
                lit(0).cast("long"),
                append_bits,
            )

        return transform(sequence(lit(0), lit(self.bins - 1), lit(bins_per_long)), pack)


def with_minhash(docs_df: DataFrame, hasher: MinHasher = MinHasher()) -> DataFrame:
    """Add a `fingerprint` of `text`. Rows are hashed independently, so duplicates are preserved."""
    return with_fields(
        docs_df, struct(hasher.fingerprint(col("text")).alias("fingerprint"))
    )


def as_hex(fingerprint: Column) -> Column:
    """Format a fingerprint as a lowercase hexadecimal string."""
    digits = transform(fingerprint, lambda packed: lpad(F.hex(packed), 16, "0"))
    return lower(array_join(digits, ""))
