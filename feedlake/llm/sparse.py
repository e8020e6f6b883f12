"""Sparse integer matrices in compressed sparse row (CSR) format, with matrix multiplication."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np

from feedlake.llm.kernels import run_starts


@dataclass
class Csr:
    """A CSR matrix. Row i is the slice `starts[i]:starts[i + 1]` of `columns` and `values`."""

    starts: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int

    def __post_init__(self) -> None:
        # Fast path: with exactly one entry per row, the entry index equals the row index.
        self._one_per_row = (
            len(self.columns) == self.height and np.diff(self.starts).all()
        )

    @classmethod
    def of_ranges(cls, bounds: np.ndarray) -> Self:
        """Build an incidence matrix whose row i has ones in columns `bounds[i]:bounds[i + 1]`."""
        width = int(bounds[-1])
        return cls(bounds, np.arange(width), np.ones(width, np.int64), width)

    @classmethod
    def of_choices(cls, columns: np.ndarray, width: int) -> Self:
        """Build a one-hot matrix whose row i has a one in column `columns[i]`."""
        return cls(
            np.arange(len(columns) + 1), columns, np.ones(len(columns), np.int64), width
        )

    @property
    def height(self) -> int:
        return len(self.starts) - 1

    def rows(self) -> np.ndarray:
        """Return the row index of each stored entry."""
        row_indices = np.arange(self.height)
        return (
            row_indices
            if self._one_per_row
            else np.repeat(row_indices, np.diff(self.starts))
        )

    def transposed(self) -> "Csr":
        order = _stable_sort_index(self.columns)
        starts = _row_offsets(self.columns, self.width)
        return Csr(starts, self.rows()[order], self.values[order], self.height)

    def __matmul__(self, other: "Csr") -> "Csr":
        """Multiply row by row (Gustavson, 1978), in time proportional to the scalar product count.

        Output row i is the sum over k of entry (i, k) times row k of `other`. This is vectorised
        across rows: terms are gathered in row order, then summed per output cell.
        """
        left_idx, right_idx = other._places_in_rows(self.columns)
        rows = self.rows()[left_idx]
        columns = other.columns[right_idx]
        products = self.values[left_idx] * other.values[right_idx]
        order = _stable_sort_index(cells := rows * other.width + columns)
        cells = cells[order]
        columns = columns[order]
        products = products[order]
        starts = np.flatnonzero(run_starts(cells))
        sums = np.add.reduceat(products, starts)
        return Csr(
            _row_offsets(rows[starts], self.height), columns[starts], sums, other.width
        )

    def products_by_block(
        self, other: "Csr", max_terms: int
    ) -> Iterator[tuple[int, "Csr"]]:
        """Yield the product as (start row, row block) pairs, for results too large for memory."""
        term_offsets = self.starts
        if not other._one_per_row:
            term_offsets = np.concatenate(
                [[0], np.cumsum(np.diff(other.starts)[self.columns])]
            )[term_offsets]
        for start, end in block_ranges(term_offsets, max_terms):
            block = slice(self.starts[start], self.starts[end])
            offsets = self.starts[start : end + 1] - block.start
            yield start, Csr(
                offsets, self.columns[block], self.values[block], self.width
            ) @ other

    def _places_in_rows(
        self, rows: np.ndarray
    ) -> tuple[np.ndarray | slice, np.ndarray]:
        """Return the index into `rows` and the storage index of each entry in the given rows."""
        if self._one_per_row:
            return slice(None), rows
        starts = self.starts[rows]
        counts = self.starts[rows + 1] - starts
        parent_idx = np.repeat(np.arange(len(counts)), counts)
        return (
            parent_idx,
            np.arange(len(parent_idx))
            + (starts - np.cumsum(counts) + counts)[parent_idx],
        )


def block_ranges(bounds: np.ndarray, max_size: int) -> Iterator[tuple[int, int]]:
    """Yield half-open item ranges that span at most `max_size` in `bounds`, or a single item."""
    start = 0
    while start < len(bounds) - 1:
        end = max(
            int(np.searchsorted(bounds, int(bounds[start]) + max_size, "right")) - 1,
            start + 1,
        )
        yield start, end
        start = end


def _stable_sort_index(keys: np.ndarray) -> np.ndarray | slice:
    """Return a stable sort index, or a full slice to avoid a copy if already sorted."""
    return (
        np.argsort(keys, kind="stable") if (keys[1:] < keys[:-1]).any() else slice(None)
    )


def _row_offsets(rows: np.ndarray, height: int) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(np.bincount(rows, minlength=height))])
