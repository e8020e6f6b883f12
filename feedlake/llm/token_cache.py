"""Batch tokenization that caches pre-tokens, the short parts a tokenizer never merges across."""

import struct
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from feedlake.llm.kernels import to_binary_array, flatten_bytes, to_python_values

# Token ids are stored contiguously as little-endian uint32, so data loaders can read them directly.
ID_TYPE = np.dtype("<u4")

# Enough for about a million words and their token ids.
_CACHE_BYTES = 32 * 1024 * 1024


def packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class CachedPartEncoder:
    """Encodes each distinct part once and stores the results in a size-bounded cache.

    `boundaries` marks the bytes before which a text can be split without changing its tokens.
    `encode_parts` returns the packed token ids of each part.
    """

    def __init__(
        self,
        boundaries: Callable[[np.ndarray], np.ndarray],
        encode_parts: Callable[[list[bytes]], Iterable[bytes]],
    ):
        self.boundaries = boundaries
        self.encode_parts = encode_parts
        self._parts = self._ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> pa.BinaryArray:
        """Return the packed token ids of each text."""
        data, text_offsets = flatten_bytes(texts)
        is_boundary = np.append(self.boundaries(data), True)
        is_boundary[text_offsets] = True
        part_offsets = np.flatnonzero(is_boundary)
        parts = to_binary_array(data, part_offsets).dictionary_encode()
        ids, id_offsets = flatten_bytes(
            self._ids_of(parts.dictionary).take(parts.indices)
        )
        return to_binary_array(
            ids, id_offsets[np.searchsorted(part_offsets, text_offsets)]
        )

    def _ids_of(self, parts: pa.BinaryArray) -> pa.BinaryArray:
        """Return the packed token ids of distinct parts, encoding only the cache misses."""
        # Probe the batch with the cached parts to avoid building a hash table over the cache.
        batch_idx = pc.index_in(self._parts, parts)
        cache_idx = np.full(len(parts), -1)
        cache_idx[batch_idx.drop_null()] = pc.indices_nonzero(batch_idx.is_valid())
        new_parts = parts.filter(cache_idx < 0)
        new_ids = pa.array(self.encode_parts(to_python_values(new_parts)), pa.binary())
        cache_idx[cache_idx < 0] = len(self._parts) + np.arange(len(new_parts))
        all_ids = pa.concat_arrays([self._ids, new_ids])
        batch_ids = all_ids.take(cache_idx)
        if self._parts.nbytes + new_parts.nbytes + all_ids.nbytes <= _CACHE_BYTES:
            self._parts, self._ids = pa.concat_arrays([self._parts, new_parts]), all_ids
        elif 2 * len(new_parts) > len(parts):
            # The cache is full and mostly misses, so the input has drifted. Reset it to this batch.
            self._parts, self._ids = parts, batch_ids
        return batch_ids
