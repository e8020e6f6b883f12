"""Aggregate any number of rows into a model-sized matrix of sums."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from feedlake.functions.vectors import from_matrix, to_matrix


def sum_over_batches(
    df: DataFrame,
    shape: tuple[int, int],
    batch_func: Callable[[pa.RecordBatch], np.ndarray],
) -> np.ndarray:
    """Sum the matrices that `batch_func` returns for all record batches of `df`.

    Each task computes a partial sum and Spark aggregates these by matrix row, so only one matrix
    of the given shape is collected to the driver.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            total += batch_func(batch)
        nonzero_rows = np.flatnonzero(total.any(axis=1))
        yield pa.record_batch(
            {"row": nonzero_rows, "cells": from_matrix(total[nonzero_rows])}
        )

    sum_exprs = ", ".join(f"sum(cells[{column}])" for column in range(shape[1]))
    partial_sums = df.mapInArrow(sum_partition, "row bigint, cells array<double>")
    summed = (
        partial_sums.groupBy("row")
        .agg(expr(f"array({sum_exprs})").alias("cells"))
        .toArrow()
    )
    matrix = np.zeros(shape)
    if summed.num_rows:
        matrix[summed["row"].to_numpy()] = to_matrix(summed["cells"])
    return matrix


def sum_by_row(
    row_indices: np.ndarray, values: np.ndarray, num_rows: int
) -> np.ndarray:
    """Scatter-add the rows of `values` at `row_indices` into a matrix with `num_rows` rows."""
    return np.column_stack(
        [np.bincount(row_indices, column, num_rows) for column in values.T]
    )
