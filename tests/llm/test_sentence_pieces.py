import hashlib
import random
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from feedlake.llm import queries
from feedlake.llm.sentence_pieces import (
    BacktrackingEncoder,
    PieceModel,
    decode_pieces,
    encode_pieces,
)
from tests.building import collect_sorted
from tests.llm.corpus import (
    assert_preserves_columns,
    make_documents_df,
    make_edge_case_rows,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def library():
    path = queries.tokenizer_path(queries.PIECE_MODEL)
    return SentencePieceProcessor(model_file=path.removeprefix("file://"))


@pytest.fixture(scope="module")
def model(spark):
    return PieceModel.load(spark, queries.tokenizer_path(queries.PIECE_MODEL))


def pack_ids(ids):
    return np.array(ids, "<u4").tobytes()


def test_sample_corpus_matches_sentencepiece(spark, sample_folder, library):
    expected = []
    for id, text in collect_sorted(
        queries.read_table(spark, sample_folder), "doc_id", "text"
    ):
        ids = library.encode(text, add_bos=True, add_eos=True)
        payloads = pack_ids(ids), library.decode(ids).encode()
        expected.append(
            (
                id,
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert collect_sorted(queries.piece_round_trips(spark, sample_folder)) == expected


def test_edge_cases_and_random_texts_match_sentencepiece(spark, model, library):
    rng = random.Random(0)
    edge_case_tokens = [
        *" ▁\n\t\x00\ufffd\ufeff\U0001f9ff語e\u0301=-",
        "<s>",
        "<0x41>",
        "<unk>",
        " " * 7,
    ]
    pools = [list(model.ids), edge_case_tokens, list("aeinrst")]
    texts = [
        "".join(map(rng.choice, rng.choices(pools, k=n % 30))) for n in range(4_000)
    ]
    texts += [character * n for character in " =a." for n in (*range(70), 20_001)]
    encoded_df = encode_pieces(
        make_documents_df(spark, [*make_edge_case_rows(), *enumerate(texts)]), model
    )
    rows = decode_pieces(encoded_df, model).collect()
    assert len(rows) == len(make_edge_case_rows()) + len(texts)
    for row in rows:
        ids = library.encode(row.text or "", add_bos=True, add_eos=True)
        assert (row.ids, row.decoded) == (pack_ids(ids), library.decode(ids))


def test_decoding_arbitrary_ids_matches_sentencepiece(spark, model, library):
    rng = random.Random(1)
    byte_fallback_ids = [model.byte_ids[byte] for byte in "é 語▁".encode()]
    pool = [
        0,
        1,
        2,
        *byte_fallback_ids,
        *(model.ids[piece] for piece in (" ", "  ", " the", "in")),
    ]
    id_sequences = [rng.choices(pool, k=n % 8) for n in range(3_000)]
    rows = [(pack_ids(ids), library.decode(ids) if ids else "") for ids in id_sequences]
    rows += [(None, ""), (pack_ids([model.size]), library.decode([model.unknown_id]))]
    decoded_df = decode_pieces(
        spark.createDataFrame(rows, "ids binary, expected string"), model
    )
    assert decoded_df.filter("NOT decoded <=> expected").take(3) == []


@given(
    st.dictionaries(
        st.text("abc", min_size=2, max_size=4), st.integers(0, 4), max_size=25
    ),
    st.text("abc", max_size=30),
)
def test_backtracking_matches_bpe_merging_for_any_vocabulary(merges, text):
    scores = dict.fromkeys("ab", 0) | merges
    symbols = list(text)
    while merge_positions := [
        pos for pos, (a, b) in enumerate(pairwise(symbols), 1) if a + b in scores
    ]:
        pos = max(
            merge_positions, key=lambda pos: scores[symbols[pos - 1] + symbols[pos]]
        )
        symbols[pos - 1 : pos + 1] = [symbols[pos - 1] + symbols[pos]]
    model = PieceModel(dict.fromkeys(scores, 0), scores, [], 0, 1, 2, len(scores))
    assert BacktrackingEncoder(model).split(text) == symbols


def test_handles_empty_input_preserves_columns_and_can_omit_bos_eos(
    spark, model, library
):
    assert (
        decode_pieces(
            encode_pieces(make_documents_df(spark, []), model), model
        ).collect()
        == []
    )
    docs_df = with_conflicting_columns(make_documents_df(spark, [(1, "a b")]))
    encoded_df = encode_pieces(docs_df, model, with_ends=False)
    assert encoded_df.first().ids == pack_ids(library.encode("a b"))
    assert_preserves_columns(
        docs_df, decode_pieces(encoded_df, model), ["ids", "decoded"]
    )
