"""An exact backtracking encoder and a decoder for SentencePiece BPE.

A piece sequence is the encoding of its text if and only if every adjacent pair, encoded in
isolation, yields the same two pieces (van Antwerpen and Neubeck, 2024). The encoder therefore does
not need to replay merges over the text. It picks the longest piece at each position, checks that it
is compatible with the previous piece, and backtracks to shorter pieces on failure. Dead ends are
recorded so they are never revisited.

The `sentencepiece` library is only used when loading the vocabulary.
"""

import math
import re
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from typing import Self

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit
from sentencepiece import SentencePieceProcessor

from feedlake.llm.kernels import (
    Kernel,
    flatten_bytes,
    cache_per_worker,
    sanitised_text,
    with_kernel,
)
from feedlake.llm.token_cache import ID_TYPE, CachedPartEncoder, packed

# The vocabulary's space marker, and the decoded text of the unknown piece.
_SPACE_MARKER = "▁"
_UNKNOWN_TEXT = " ⁇ "
_PAIR_CACHE_SIZE = 400_000
_INVALID_BYTE_PATTERN = re.compile("[\udc80-\udcff]")
# Synthetic text used to detect unsupported model types and any normalisation.
_PROBE_TEXT = "  Unbelievably interchangeable ﬁlibusters  re-tokenise\t1234 Ａ naïve\n\U0001f9ff texts "


@dataclass(frozen=True)
class PieceModel:
    """The vocabulary of a SentencePiece BPE model, with space markers replaced by spaces."""

    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: list[int]
    unknown_id: int
    begin_id: int
    end_id: int
    size: int

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model file from any file system that Spark supports.

        The model must be BPE with byte fallback, a dummy prefix and no text normalisation. Other
        models raise ValueError rather than produce incorrect encodings.
        """
        content = spark.read.format("binaryFile").load(path).first()["content"]
        processor = SentencePieceProcessor(model_proto=bytes(content))
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        ids = {
            processor.id_to_piece(piece_id).replace(_SPACE_MARKER, " "): piece_id
            for piece_id in range(len(processor))
            if not any(is_special(piece_id) for is_special in special_checks)
        }
        model = cls(
            ids=ids,
            scores={
                piece: processor.get_score(piece_id) for piece, piece_id in ids.items()
            },
            byte_ids=[processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)],
            unknown_id=processor.unk_id(),
            begin_id=processor.bos_id(),
            end_id=processor.eos_id(),
            size=len(processor),
        )
        if BacktrackingEncoder(model).encode(f" {_PROBE_TEXT}") != processor.encode(
            _PROBE_TEXT
        ):
            raise ValueError(
                f"{path} is no BPE model with byte fallback and plain text"
            )
        return model


def encode_pieces(
    docs: DataFrame, model: PieceModel, with_ends: bool = True
) -> DataFrame:
    """Add `ids`: the full text's piece ids, packed as little-endian unsigned 32-bit integers.

    `with_ends` adds the BOS and EOS ids. Null text is treated as empty and has no pieces.
    Rows are encoded independently, so duplicate rows are preserved.
    """
    kernel = _build_encode_kernel(docs.sparkSession, model, with_ends)
    return with_kernel(docs, kernel, "ids binary", sanitised_text())


def decode_pieces(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Add `decoded`: the text decoded from the packed `ids`.

    Control ids produce no output, and each invalid UTF-8 byte becomes U+FFFD. Out-of-vocabulary ids
    decode as the unknown piece. Null `ids` decode to an empty string.
    """
    kernel = _build_decode_kernel(encoded.sparkSession, model)
    return with_kernel(encoded, kernel, "decoded string", coalesce("ids", lit(b"")))


def round_trip(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Fuse `encode_pieces` and `decode_pieces` to use one Python worker per task instead of two."""
    encode = _build_encode_kernel(docs.sparkSession, model, True)
    decode = _build_decode_kernel(docs.sparkSession, model)

    def kernel(texts: pa.Array) -> list:
        (ids,) = encode(texts)
        return [ids, *decode(ids)]

    return with_kernel(docs, kernel, "ids binary, decoded string", sanitised_text())


def replace_space_markers(texts: pa.StringArray) -> pa.StringArray:
    """Replace space markers with spaces, since the model treats them as equivalent."""
    return pc.replace_substring(texts, _SPACE_MARKER, " ")


class BacktrackingEncoder:
    """Encodes a normalised string, using byte fallback for out-of-vocabulary characters."""

    def __init__(self, model: PieceModel):
        self._model = model
        self._scores = model.scores
        self._verdicts: dict[tuple[str, str], bool] = {}
        self._matcher = ahocorasick.Automaton()
        # A piece can only appear in an encoding if merging its own characters reproduces it.
        reachable = {piece for piece in model.ids if self._merged(piece) == [piece]}
        for piece in reachable:
            self._matcher.add_word(piece, (len(piece) - 1, piece))
        self._matcher.make_automaton()
        self._next_shorter = {
            piece: max(
                reachable.intersection(_prefixes(piece)), key=len, default=piece[0]
            )
            for piece in reachable
            if len(piece) > 1
        }

    def encode(self, text: str) -> list[int]:
        ids = self._model.ids
        byte_ids = self._model.byte_ids
        encoded = []
        for piece in self.split(text):
            if piece in ids:
                encoded.append(ids[piece])
            else:
                encoded += [
                    byte_ids[byte]
                    for byte in piece.replace(" ", _SPACE_MARKER).encode()
                ]
        return encoded

    def split(self, text: str) -> list[str]:
        longest_matches = list(text)
        # Matches are ordered by end index, so the last match for each start is the longest.
        for end_index, (offset, piece) in self._matcher.iter(text):
            longest_matches[end_index - offset] = piece
        dead_ends = bytearray(len(text) // 8 + 1)
        pieces, pos = [], 0
        while pos < len(text):
            piece = longest_matches[pos]
            while True:
                end = pos + len(piece)
                is_viable = not dead_ends[end >> 3] >> (end & 7) & 1
                if is_viable and (not pieces or self._compatible(pieces[-1], piece)):
                    break
                while len(piece) == 1:
                    dead_ends[pos >> 3] |= 1 << (pos & 7)
                    piece = pieces.pop()
                    pos -= len(piece)
                piece = self._next_shorter[piece]
            pieces.append(piece)
            pos = end
        return pieces

    def _compatible(self, left: str, right: str) -> bool:
        """Return whether applying BPE merges to `left + right` yields the same two pieces."""
        is_compatible = self._verdicts.get((left, right))
        if is_compatible is None:
            if len(self._verdicts) == _PAIR_CACHE_SIZE:
                self._verdicts.clear()
            is_compatible = self._verdicts[left, right] = self._merged(
                left + right
            ) == [left, right]
        return is_compatible

    def _merged(self, text: str) -> list[str]:
        """Apply standard BPE: repeatedly merge the top-scoring adjacent pair, leftmost on ties."""
        symbols, get_score = list(text), self._scores.get
        pair_scores = [
            get_score(left + right, -math.inf) for left, right in zip(text, text[1:])
        ]
        while pair_scores and (best_score := max(pair_scores)) > -math.inf:
            i = pair_scores.index(best_score)
            symbols[i] += symbols.pop(i + 1)
            del pair_scores[i]
            if i:
                pair_scores[i - 1] = get_score(symbols[i - 1] + symbols[i], -math.inf)
            if i < len(pair_scores):
                pair_scores[i] = get_score(symbols[i] + symbols[i + 1], -math.inf)
        return symbols


def _build_encode_kernel(
    spark: SparkSession, model: PieceModel, with_ends: bool
) -> Kernel:
    get_encoder = cache_per_worker(spark, part_encoder, asdict(model))
    special_ids = [
        [piece_id] if with_ends and piece_id >= 0 else []
        for piece_id in (model.begin_id, model.end_id)
    ]
    bos, eos = map(packed, special_ids)

    def kernel(texts: pa.Array) -> list:
        prefixed_texts = pc.binary_join_element_wise(
            " ", replace_space_markers(texts), ""
        )
        ids = get_encoder().encode(pc.if_else(pc.equal(texts, ""), "", prefixed_texts))
        return [pc.binary_join_element_wise(bos, ids, eos, b"")]

    return kernel


def _build_decode_kernel(spark: SparkSession, model: PieceModel) -> Kernel:
    get_piece_bytes = cache_per_worker(spark, id_bytes, asdict(model))
    space_byte_id = model.byte_ids[ord(" ")]
    unknown_id = model.unknown_id

    def kernel(encodings: pa.Array) -> list:
        data, offsets = flatten_bytes(encodings)
        ids = data.view(ID_TYPE)
        ids = np.where(ids < len(get_piece_bytes()), ids, unknown_id)
        text, starts = flatten_bytes(get_piece_bytes().take(ids))
        row_ranges = zip(
            offsets[:-1] // ID_TYPE.itemsize, offsets[1:] // ID_TYPE.itemsize
        )
        return [
            [
                decode_row(text, ids[first:end], starts[first : end + 1])
                for first, end in row_ranges
            ]
        ]

    def decode_row(text: np.ndarray, ids: np.ndarray, starts: np.ndarray) -> str:
        is_control = starts[1:] == starts[:-1]
        # A multi-byte character cannot span a control id, so decode each segment separately.
        boundaries = [starts[0], *starts[:-1][is_control], starts[-1]]
        decoded = "".join(
            _decode_utf8(text[a:b].tobytes())
            for a, b in zip(boundaries, boundaries[1:])
        )
        keep_leading_space = decoded and ids[np.argmin(is_control)] in (
            space_byte_id,
            unknown_id,
        )
        return decoded if keep_leading_space else decoded.removeprefix(" ")

    return kernel


def _prefixes(piece: str) -> Iterator[str]:
    return (piece[:length] for length in range(1, len(piece)))


def part_encoder(fields: dict) -> CachedPartEncoder:
    """Build an encoder that splits at character boundaries whose byte pair occurs in no piece."""
    model = PieceModel(**fields)
    encoder = BacktrackingEncoder(model)
    can_split = np.ones((256, 256), bool)
    can_split[:, 0x80:0xC0] = False
    for piece in map(str.encode, model.ids):
        can_split[list(piece[:-1]), list(piece[1:])] = False

    def find_boundaries(data: np.ndarray) -> np.ndarray:
        return can_split.ravel()[np.roll(data, 1).astype(np.uint16) << 8 | data]

    def encode_parts(parts: list[bytes]) -> Iterator[bytes]:
        return (packed(encoder.encode(part.decode())) for part in parts)

    return CachedPartEncoder(find_boundaries, encode_parts)


def id_bytes(fields: dict) -> pa.BinaryArray:
    """Build a lookup table from piece id to UTF-8 bytes."""
    model = PieceModel(**fields)
    bytes_by_id = {piece_id: piece.encode() for piece, piece_id in model.ids.items()}
    bytes_by_id |= {
        piece_id: bytes([byte]) for byte, piece_id in enumerate(model.byte_ids)
    }
    bytes_by_id[model.unknown_id] = _UNKNOWN_TEXT.encode()
    return pa.array(
        [bytes_by_id.get(piece_id, b"") for piece_id in range(model.size)], pa.binary()
    )


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return _INVALID_BYTE_PATTERN.sub("�", data.decode(errors="surrogateescape"))
