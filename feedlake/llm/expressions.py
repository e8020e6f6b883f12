"""Column expressions for text and array processing that run in near-linear time."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    greatest,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    transform,
    when,
    xxhash64,
    zip_with,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once rather than per element in nested lambdas."""
    return transform(array(value), lambda bound: body(bound))[0]


def total(values: Column) -> Column:
    """Sum an array of integers."""
    return aggregate(values, lit(0).cast("long"), lambda acc, x: acc + x)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan over an array, such as a cumulative sum.

    The stride doubles on each pass. Appending to an array instead would copy it once per element.
    """

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return transform(
            acc,
            lambda x, i: when(i < stride, x).otherwise(combine(acc[i - stride], x)),
        )

    def scan(items: Column) -> Column:
        last_level = log2(F.size(items) + 1).cast("int")
        return aggregate(sequence(lit(0), last_level), items, scan_step)

    return let(values, scan)


def window_hashes(items: Column, size: int) -> Column:
    """Return a 64-bit hash per sliding window of `size` items, built from half-window hashes."""
    if size == 1:
        return transform(items, lambda item: xxhash64(item))
    step = size // 2

    def combine_halves(half_hashes: Column) -> Column:
        count = greatest(F.size(half_hashes) - step, lit(0))
        first = F.slice(half_hashes, 1, count)
        second = F.slice(half_hashes, step + 1, count)
        return zip_with(first, second, lambda left, right: xxhash64(left, right))

    return let(window_hashes(items, size - step), combine_halves)
