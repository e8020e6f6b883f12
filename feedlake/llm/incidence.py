"""Alignment of two tokenisations of the same texts using incidence matrix products.

For token-byte matrices A and B, `A @ B.T` gives the byte overlap of each token pair. For
token-group matrices G and H, `G @ H.T` links tokens in the same group. Texts are concatenated, so
a single product covers a whole block.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from enum import Enum
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from feedlake.llm.kernels import to_binary_array, flatten_bytes
from feedlake.llm.sparse import Csr, block_ranges
from feedlake.llm.token_cache import ID_TYPE
from feedlake.llm.vocabularies import Vocabulary

# Id suffixes in a group listing: within a side, between sides, between groups, at end of text.
SEPARATORS = (",", "|", ";", "")

# Bytes or terms per block, sized to keep a matrix product's arrays in the CPU cache.
_ALIGNMENT_BLOCK_SIZE = 2**15


class LinkKind(Enum):
    """Criterion for linking two tokens: overlapping bytes or membership of the same group."""

    OVERLAP = "overlap"
    SHARED_GROUP = "shared group"


class Tokens(NamedTuple):
    """One tokenisation: token `ids`, per-text offsets (`bounds`) and two incidence matrices."""

    ids: np.ndarray
    bounds: np.ndarray
    to_bytes: Csr
    to_groups: Csr


class Links(NamedTuple):
    """Parallel arrays of each link's text index, token indices and shared byte or group count."""

    text: np.ndarray
    a: np.ndarray
    b: np.ndarray
    weight: np.ndarray


@dataclass(frozen=True)
class Alignment:
    """Token alignment for a block of texts starting at row `first_text` of its batch."""

    first_text: int
    a: Tokens
    b: Tokens

    def __len__(self) -> int:
        return len(self.a.bounds) - 1

    def links(self, kind: LinkKind) -> Iterator[Links]:
        """Yield all links in order, in chunks of bounded size."""
        by_bytes = kind is LinkKind.OVERLAP
        left, right = (
            side.to_bytes if by_bytes else side.to_groups for side in (self.a, self.b)
        )
        token_to_text = np.repeat(np.arange(len(self)), np.diff(self.a.bounds))
        for start, product in left.products_by_block(
            right.transposed(), _ALIGNMENT_BLOCK_SIZE
        ):
            a_indices = start + product.rows()
            yield Links(
                token_to_text[a_indices], a_indices, product.columns, product.values
            )

    def num_groups(self) -> np.ndarray:
        groups = self.a.to_groups
        return np.diff(np.append(groups.columns, groups.width)[self.a.bounds])

    def num_group_links(self) -> np.ndarray:
        """Count shared-group links per text as `G @ (H.T @ ones)`, linear for any group size."""
        ones = Csr.of_choices(np.zeros(len(self.b.ids), np.int64), 1)
        link_counts = self.a.to_groups @ (self.b.to_groups.transposed() @ ones)
        return np.diff(
            np.concatenate([[0], np.cumsum(link_counts.values)])[self.a.bounds]
        )

    def listings(self, formatted_ids: pa.BinaryArray) -> pa.StringArray:
        """Format each text's groups as `a1,a2|b1;a3|b2,b3`.

        `formatted_ids` is a lookup table of every id suffixed with every separator.
        """
        a_starts, b_starts = (
            side.to_groups.transposed().starts for side in (self.a, self.b)
        )
        entries = np.empty(len(self.a.ids) + len(self.b.ids), np.int64)
        for side, other_offsets in ((self.a, b_starts), (self.b, a_starts[1:])):
            positions = np.arange(len(side.ids)) + other_offsets[side.to_groups.columns]
            entries[positions] = side.ids * len(SEPARATORS)
        bounds = self.a.bounds + self.b.bounds
        entries[a_starts[1:] + b_starts[:-1] - 1] += SEPARATORS.index("|")
        entries[a_starts[1:] + b_starts[1:] - 1] += SEPARATORS.index(";")
        entries[np.unique(bounds)[1:] - 1] += SEPARATORS.index("") - SEPARATORS.index(
            ";"
        )
        data, offsets = flatten_bytes(formatted_ids.take(entries))
        return to_binary_array(data, offsets[bounds]).view(pa.string())


def align(
    texts: pa.StringArray, vocab_a: Vocabulary, vocab_b: Vocabulary
) -> Iterator[Alignment]:
    """Tokenise each text with a leading space and yield one alignment per block.

    A text has no tokens if it is empty or fails to round-trip through either vocabulary.
    """
    prefixed = pc.binary_join_element_wise(" ", texts, "")
    encoded = [vocab.encode(prefixed) for vocab in (vocab_a, vocab_b)]
    is_valid = pc.not_equal(texts, "")
    for vocab, packed in zip((vocab_a, vocab_b), encoded):
        ids, bounds = _unpack_ids(packed)
        data, offsets = flatten_bytes(vocab.token_bytes().take(ids))
        decoded = to_binary_array(data, offsets[bounds])
        is_valid = pc.and_(is_valid, pc.equal(decoded, prefixed.view(pa.binary())))
    encoded = [pc.if_else(is_valid, packed, b"") for packed in encoded]
    lengths = [
        pc.binary_length(vocab.token_bytes()).to_numpy() for vocab in (vocab_a, vocab_b)
    ]
    for start, end in block_ranges(flatten_bytes(prefixed)[1], _ALIGNMENT_BLOCK_SIZE):
        yield Alignment(
            start, *_build_tokens([packed[start:end] for packed in encoded], lengths)
        )


def _build_tokens(
    encoded: list[pa.BinaryArray], lengths: list[np.ndarray]
) -> Iterator[Tokens]:
    sides = list(map(_unpack_ids, encoded))
    offsets = [
        np.concatenate([[0], np.cumsum(sizes[ids])])
        for (ids, _), sizes in zip(sides, lengths)
    ]
    is_shared_boundary = np.bincount(np.concatenate(offsets)) == len(sides)
    num_groups = np.count_nonzero(is_shared_boundary) - 1
    for (ids, bounds), token_offsets in zip(sides, offsets):
        groups = Csr.of_choices(
            np.cumsum(is_shared_boundary[token_offsets[:-1]]) - 1, num_groups
        )
        yield Tokens(ids.astype(np.int64), bounds, Csr.of_ranges(token_offsets), groups)


def _unpack_ids(packed: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flatten_bytes(packed)
    return data.view(ID_TYPE), offsets.astype(np.int64) // ID_TYPE.itemsize
