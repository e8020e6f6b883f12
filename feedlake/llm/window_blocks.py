"""Compact shuffle of text windows (one per word) at about ten bytes per window.

Windows are shuffled as *blocks*: one row holding the packed columns of all windows that a task
sends to the same bucket. Each task's fan-out is bounded, which keeps blocks large at any scale.
If the corpus needs more buckets than that, each additional shuffle partitions on one more digit of
the bucket id, as in a radix sort.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from feedlake.llm.kernels import map_groups, run_starts

BLOCK_SCHEMA = "bucket long, size long, places binary, hashes binary"
MAX_FAN_OUT = 8_192


class Windows(NamedTuple):
    """Int64 columns holding each window's document, starting word index and hash.

    `lag` is the distance in words back to the window's first occurrence in the same document; a
    nonzero value marks a repeat. `route` holds the remaining digits of the destination bucket id.
    Windows that need no further cross-document comparison are *resolved* and have no hash.
    """

    doc_id: np.ndarray
    variant: np.ndarray
    start: np.ndarray
    lag: np.ndarray
    hash: np.ndarray | None
    route: np.ndarray

    def take(self, indexer: np.ndarray) -> Self:
        return type(self)(
            *(None if column is None else column[indexer] for column in self)
        )

    def pack(self) -> tuple[bytes, bytes | None]:
        """Return position deltas and routes, byte-shuffled and compressed, and the raw hashes."""
        deltas = np.diff([self.doc_id, self.variant, self.start, self.lag], prepend=0)
        byte_planes = np.append(deltas, self.route).view(np.uint8).reshape(-1, 8).T
        positions = pa.compress(byte_planes.tobytes(), "zstd", asbytes=True)
        return positions, None if self.hash is None else self.hash.tobytes()

    @classmethod
    def unpack(cls, blocks: pa.Table) -> Self:
        """Decode and concatenate the windows of all blocks, without their hashes."""
        sizes = blocks["size"].to_pylist()
        columns = np.empty((len(cls._fields) - 1, sum(sizes)), np.int64)
        offset = 0
        for size, packed in zip(sizes, blocks["places"].to_pylist()):
            block_columns = columns[:, offset : offset + size]
            offset = offset + size
            byte_planes = np.frombuffer(
                pa.decompress(packed, block_columns.nbytes, "zstd"), np.uint8
            )
            *deltas, route = (
                byte_planes.reshape(8, -1).T.copy().view(np.int64).reshape(-1, size)
            )
            block_columns[:] = [*np.cumsum(deltas, axis=1), route]
        *positions, route = columns
        return cls(*positions, None, route)


# Per-bucket callback, given the bucket id, its hashed windows and its resolved windows.
BucketHandler = Callable[[int, Windows, Windows], pa.Table]


@dataclass(frozen=True)
class Router:
    """Co-locates windows with equal routes, using `passes` shuffles of `fan_out` ways each."""

    fan_out: int
    passes: int

    @classmethod
    def for_buckets(cls, num_buckets: int, max_fan_out: int = MAX_FAN_OUT) -> Self:
        passes = max(math.ceil(math.log(num_buckets, max_fan_out)), 1)
        return cls(math.ceil(num_buckets ** (1 / passes)), passes)

    def deal(self, windows: Windows, source_bucket: int) -> pa.RecordBatch:
        """Partition the windows of `source_bucket` into blocks for the next shuffle pass.

        On the first pass, `source_bucket` can be any number. Window order is preserved so that
        blocks compress well.
        """
        num_buckets = self.fan_out**self.passes
        route, digits = np.divmod(windows.route % num_buckets, self.fan_out)
        outgoing = windows._replace(route=route)
        order = np.argsort(
            digits.astype(np.min_scalar_type(self.fan_out)), kind="stable"
        )
        groups = np.split(order, np.flatnonzero(run_starts(digits[order])))[1:]
        blocks = [outgoing.take(group).pack() for group in groups]
        first_bucket = source_bucket * self.fan_out % num_buckets
        columns = {
            "bucket": pa.array(
                [first_bucket + digits[group[0]] for group in groups], pa.int64()
            ),
            "size": pa.array(map(len, groups), pa.int64()),
            "places": pa.array([positions for positions, _ in blocks], pa.binary()),
            "hashes": pa.array([hashes for _, hashes in blocks], pa.binary()),
        }
        return pa.record_batch(columns)

    def gather(
        self,
        blocks: DataFrame,
        relay_handler: BucketHandler,
        final_handler: BucketHandler,
        schema: str,
    ) -> DataFrame:
        """Shuffle first-pass blocks to their final buckets and apply `final_handler` to each bucket.

        In each intermediate bucket, `relay_handler` must call `deal` to prepare the next pass.
        """
        for _ in range(self.passes - 1):
            blocks = map_groups(
                blocks.groupBy("bucket"),
                partial(_process_bucket, stop=relay_handler),
                BLOCK_SCHEMA,
            )
        return map_groups(
            blocks.groupBy("bucket"),
            partial(_process_bucket, stop=final_handler),
            schema,
        )


def _process_bucket(blocks: pa.Table, stop: BucketHandler) -> pa.Table:
    hashed_blocks = blocks.drop_null()
    resolved_blocks = blocks.filter(blocks["hashes"].is_null())
    hashes = np.frombuffer(b"".join(hashed_blocks["hashes"].to_pylist()), np.int64)
    hashed_windows = Windows.unpack(hashed_blocks)._replace(hash=hashes)
    return stop(
        blocks["bucket"][0].as_py(), hashed_windows, Windows.unpack(resolved_blocks)
    )
