"""Unicode-aware tokenisation of free text."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    contains,
    lit,
    lower,
    regexp_extract_all,
    rlike,
)


def tokens(text: Column | str) -> Column:
    """Extract lowercase runs of letters and decimal digits in order; null gives an empty array."""
    lowered = lower(coalesce(text, lit("")))
    return regexp_extract_all(lowered, lit(r"[\p{L}\p{Nd}]+"), 0)


def code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of `texts` and the source text index of each."""
    points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4").astype(np.int64)
    return points, np.repeat(np.arange(len(texts)), list(map(len, texts)))


def has_letter(text: Column | str) -> Column:
    return rlike(text, lit(r"\p{L}"))


def has_link(text: Column | str) -> Column:
    return contains(text, lit("http://")) | contains(text, lit("https://"))
