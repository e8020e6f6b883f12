"""Helpers for running NumPy and Arrow kernels over batches of texts with bounded memory."""

import ctypes
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from feedlake.llm.expressions import text_or_empty
from feedlake.llm.frames import with_fields

BATCH_BYTES = 4 * 1024 * 1024
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

Built = TypeVar("Built")
# Takes one Arrow array per input column and returns the values of each output column.
Kernel = Callable[..., Sequence]


def sanitised_text() -> Column:
    """Sanitise `text` for Python workers: nulls become empty and invalid UTF-8 becomes U+FFFD."""
    return make_valid_utf8(text_or_empty())


def with_kernel(
    df: DataFrame, kernel: Kernel, schema: str, *inputs: Column
) -> DataFrame:
    """Add the columns in `schema` by applying `kernel` to batches of `inputs` as an Arrow UDF."""
    _limit_batches(df.sparkSession)
    return_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(return_type))

    def run(*arrays: pa.Array) -> pa.Array:
        columns = [
            pa.array(values, field.type)
            for values, field in zip(kernel(*arrays), fields)
        ]
        _release_memory()
        return pa.StructArray.from_arrays(columns, fields=fields)

    return with_fields(df, arrow_udf(run, return_type)(*inputs))


def map_batches(
    df: DataFrame,
    kernel: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply `kernel` to each Arrow record batch and return the resulting rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from kernel(batch)
            _release_memory()

    _limit_batches(df.sparkSession)
    return df.mapInArrow(run, schema)


def map_groups(
    groups: GroupedData, kernel: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply `kernel` to each group as an Arrow table. Groups must be bounded in size."""

    def run(group: pa.Table) -> pa.Table:
        result = kernel(group)
        _release_memory()
        return result

    return groups.applyInArrow(run, schema)


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., Built], *args: object
) -> Callable[[], Built]:
    """Return a getter that calls `factory(*args)` once per Python worker and caches the result.

    The arguments are broadcast, so they must be plain data of a fixed size, such as a vocabulary.
    """
    broadcast = spark.sparkContext.broadcast({"arguments": args})

    def get_resource() -> Built:
        if "built" not in broadcast.value:
            broadcast.value["built"] = factory(*broadcast.value["arguments"])
        return broadcast.value["built"]

    return get_resource


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary array without nulls."""
    values = values.cast(pa.binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int32)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array from bytes and offsets; the inverse of `flatten_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_python_values(values: pa.Array) -> list:
    """Convert a string or binary array to a Python list, several times faster than `to_pylist`."""
    return values.to_numpy(zero_copy_only=False).tolist()


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and each row that differs from the previous row in any column."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return is_start


def _limit_batches(spark: SparkSession) -> None:
    """Limit the session's Arrow batch size to `BATCH_BYTES` to bound memory use on long texts."""
    spark.conf.set(_BATCH_BYTES_CONF, str(BATCH_BYTES))


def _release_memory() -> None:
    """Return freed memory to the OS, so idle workers do not retain memory that the JVM needs."""
    pa.default_memory_pool().release_unused()
    # NumPy and the tokenizers allocate through libc, which may not provide `malloc_trim`.
    if trim := getattr(ctypes.pythonapi, "malloc_trim", None):
        trim(0)
