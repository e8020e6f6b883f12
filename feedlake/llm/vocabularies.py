"""A common interface to byte-level and SentencePiece tokenizers: text to ids, and ids to bytes."""

import json
import re
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass
from typing import Self

import pyarrow as pa
import tiktoken
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from feedlake.llm import packing, sentence_pieces
from feedlake.llm.kernels import cache_per_worker
from feedlake.llm.token_cache import CachedPartEncoder, packed
from feedlake.sources.filesystem import FileSystem

# Bytes that a byte-level vocabulary maps to themselves. The rest map to code points from U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# Pre-tokenization pattern that byte-level tokenizers use to split text before merging.
_WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# A short Latin, Greek or Cyrillic word, whose letters all Unicode versions classify the same way.
_PLAIN_PART = re.compile(rb"[\x00-\xd3]{1,64}")
# Serialized protobuf `normalizer_spec { add_dummy_prefix: false }`. Append it to override a model.
_NO_DUMMY_PREFIX = b"\x1a\x02\x18\x00"
_PARTS_PER_CALL = 1_024


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer with `size` ids that neither adds special tokens nor parses them from text.

    `encode` returns packed token ids for texts that begin with a space. `token_bytes` returns the
    bytes of every id. The state behind both is built once per Python worker.
    """

    size: int
    encode: Callable[[pa.StringArray], pa.BinaryArray]
    token_bytes: Callable[[], pa.BinaryArray]

    @classmethod
    def byte_level(cls, spark: SparkSession, path: str) -> Self:
        """Load a byte-level BPE from a `tokenizers` file on any file system Spark can read."""
        config = json.loads(FileSystem(spark, path).read_text(path))
        if (config["decoder"] or {}).get("type") != "ByteLevel":
            raise ValueError(f"{path} is no byte-level tokenizer")
        definition = json.dumps(config | {"added_tokens": []})
        entries = config["model"]["vocab"]
        encoder = cache_per_worker(
            spark, _build_byte_level_encoder, definition, _can_merge_by_rank(definition)
        )
        token_bytes = cache_per_worker(spark, _token_bytes_by_id, entries)
        return cls(
            max(entries.values()) + 1,
            lambda texts: encoder().encode(texts),
            token_bytes,
        )

    @classmethod
    def sentence_piece(cls, spark: SparkSession, path: str) -> Self:
        """Load a SentencePiece BPE model. Each text's leading space acts as the dummy prefix."""
        model = sentence_pieces.PieceModel.load(spark, path)
        content = bytes(spark.read.format("binaryFile").load(path).first()["content"])
        encoder = cache_per_worker(
            spark, _build_sentencepiece_encoder, asdict(model), content
        )

        def encode(texts: pa.StringArray) -> pa.BinaryArray:
            return encoder().encode(sentence_pieces.replace_space_markers(texts))

        return cls(
            model.size,
            encode,
            cache_per_worker(spark, sentence_pieces.id_bytes, asdict(model)),
        )


def _can_merge_by_rank(definition: str) -> bool:
    """Check whether always merging the adjacent pair with the lowest id reproduces this tokenizer.

    This holds if ids are assigned in merge order and every merged token encodes to itself.
    """
    config = json.loads(definition)
    model = Tokenizer.from_str(definition).model
    entries = config["model"]["vocab"]
    merges = config["model"].get("merges", [])
    merged_entries = ["".join(merge).replace(" ", "") for merge in merges]
    ids = [entries.get(entry, -1) for entry in merged_entries]
    expected_pre_tokenizer = {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "use_regex": True,
    }
    return (
        expected_pre_tokenizer.items() <= (config["pre_tokenizer"] or {}).items()
        and not config["normalizer"]
        and ids == list(range(256, 256 + len(ids)))
        and all(
            [token.value for token in model.tokenize(entry)] == [entry]
            for entry in merged_entries
        )
    )


def _build_byte_level_encoder(definition: str, by_rank: bool) -> CachedPartEncoder:
    """Build an encoder. If `by_rank`, plain parts use `tiktoken`, several times faster per word."""
    base_encoder = packing.part_encoder(definition)
    model = json.loads(definition)["model"]
    if not by_rank:
        return base_encoder
    tokens = _token_bytes_by_id(model["vocab"]).to_pylist()[
        : 256 + len(model["merges"])
    ]
    ranks = {token: rank for rank, token in enumerate(tokens)}
    fast_encoder = tiktoken.Encoding(
        "", pat_str=_WORD_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )

    def encode_parts(parts: list[bytes]) -> Iterator[bytes]:
        plain_mask = list(map(bool, map(_PLAIN_PART.fullmatch, parts)))
        fallback_ids = iter(
            base_encoder.encode_parts(
                [part for part, is_plain in zip(parts, plain_mask) if not is_plain]
            )
        )
        for part, is_plain in zip(parts, plain_mask):
            yield (
                packed(fast_encoder.encode_ordinary(part.decode()))
                if is_plain
                else next(fallback_ids)
            )

    return CachedPartEncoder(base_encoder.boundaries, encode_parts)


def _build_sentencepiece_encoder(fields: dict, content: bytes) -> CachedPartEncoder:
    """Build an encoder with no dummy prefix, since parts already include any leading space."""
    processor = SentencePieceProcessor(model_proto=content + _NO_DUMMY_PREFIX)

    def encode_parts(parts: list[bytes]) -> Iterator[bytes]:
        for start in range(0, len(parts), _PARTS_PER_CALL):
            texts = [part.decode() for part in parts[start : start + _PARTS_PER_CALL]]
            yield from map(packed, processor.encode(texts, num_threads=1))

    return CachedPartEncoder(
        sentence_pieces.part_encoder(fields).boundaries, encode_parts
    )


def _token_bytes_by_id(entries: dict[str, int]) -> pa.BinaryArray:
    non_printable = sorted(set(range(256)).difference(_PRINTABLE))
    to_latin = {0x100 + offset: byte for offset, byte in enumerate(non_printable)}
    bytes_by_id = {
        token_id: entry.translate(to_latin).encode("latin-1")
        for entry, token_id in entries.items()
    }
    return pa.array(
        [bytes_by_id.get(token_id, b"") for token_id in range(max(bytes_by_id) + 1)],
        pa.binary(),
    )
