import random
import string

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from feedlake.llm import queries
from tests.building import make_df, collect_sorted
from tests.llm.corpus import (
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

STAGES = dict(corpus_pipeline.STAGES)


def make_corpus_df(spark, rows):
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    return make_df(spark, schema, [(*row, None, len(row[1] or "")) for row in rows])


def test_applies_all_stages_and_preserves_clean_documents(spark, tmp_path):
    long_text = generate_text(3_000, "long")
    passage = generate_text(60, "passage")
    unique_text = generate_text(300, "own", "bb")
    suffix = f"{generate_text(60, 'settings')} password:"
    # The passwords are fake test data.
    cases = {
        1: (long_text, long_text),
        2: (f"{long_text} more", None),
        3: (f"{passage}\n{generate_text(300, 3)}",) * 2,
        4: (f"{unique_text}\n{passage}", unique_text),
        5: (passage, None),
        6: (
            f"{generate_text(40, 6)} password: madeup123 ka",
            f"{generate_text(40, 6)} password: [REDACTED] ka",
        ),
        7: ("1234 5678", None),
        8: (None, None),
        11: (
            f"{generate_text(200, 11)} {suffix} madeup456",
            f"{generate_text(200, 11)} {suffix} [REDACTED]",
        ),
        12: (
            f"{generate_text(200, 12)} {suffix} madeup789",
            f"{generate_text(200, 12)} [REDACTED]",
        ),
    }
    rows = [(id, text, "bb" if id == 4 else "aa") for id, (text, _) in cases.items()]
    rows += [rows[0], (9, "これは 日本語 です", None), (10, generate_text(5, 10), None)]
    make_corpus_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))

    tokens_by_doc = {}
    pieces_df = corpus_pipeline.run(spark, str(tmp_path))
    for id, _, token_bytes in collect_sorted(pieces_df, "doc_id", "piece", "ids"):
        tokens_by_doc.setdefault(id, []).extend(
            np.frombuffer(token_bytes, "<u4").tolist()
        )
    path = queries.tokenizer_path(queries.BYTE_TOKENIZER).removeprefix("file://")
    tokenizer = Tokenizer.from_file(path)
    decoded = {
        id: tokenizer.decode(token_ids[:-1]) for id, token_ids in tokens_by_doc.items()
    }
    expected = {id: text for id, (_, text) in cases.items() if text}
    assert decoded == expected | {10: generate_text(5, 10)}


def test_secrets_are_redacted_when_dedup_removes_their_context(spark):
    # The settings, passwords and keys are fake test data.
    settings, licence, notice = (generate_text(60, seed, "bb") for seed in range(3))
    begin, end = (f"-----{word} PRIVATE KEY-----" for word in ("BEGIN", "END"))
    cases = {
        1: (
            f"{settings} password: madeup111 ka",
            f"{settings} password: [REDACTED] ka",
        ),
        2: (
            f" \U0001f600 {settings} password: madeup222 ta",
            " \U0001f600 [REDACTED] ta",
        ),
        3: (
            f"{licence} {begin}\nAAAA\n{end} {notice}",
            f"{licence} [REDACTED] {notice}",
        ),
        4: (f"na {licence} {begin}\nBBBB\nCCCC\n{end} {notice}", "na [REDACTED]"),
        5: (
            f"token=madeup555 {settings} password: madeup111 ma",
            "token=[REDACTED] ma",
        ),
    }
    input_df = make_corpus_df(
        spark, [(id, text, None) for id, (text, _) in cases.items()]
    )
    deduped_df = STAGES["substring_dedup"](spark, input_df, "")
    assert (5, "token=madeup555 ma") in (
        rows := collect_sorted(deduped_df, "doc_id", "text")
    )
    redacted_df = STAGES["secret_scans"](
        spark, make_corpus_df(spark, [(*row, None) for row in rows]), ""
    )
    assert collect_sorted(redacted_df, "doc_id", "text") == [
        (id, expected) for id, (_, expected) in cases.items()
    ]


def test_drops_unknown_languages_in_known_script_and_keeps_clean_texts(
    spark, sample_folder
):
    # The Finnish, Polish and random-word texts are synthetic test data.
    rng = random.Random(0)
    unknown_texts = [
        "Eilen aamulla kävelimme järven rantaan ja katselimme, kuinka sumu nousi hitaasti veden "
        "yltä. Myöhemmin keitimme kahvia vanhassa mökissä ja puhuimme tulevan kesän "
        "suunnitelmista. Lapset halusivat lähteä kalastamaan, mutta tuuli oli liian kova.",
        "Wczoraj rano poszliśmy nad jezioro i patrzyliśmy, jak mgła powoli unosi się nad wodą. "
        "Później zaparzyliśmy kawę w starej chacie i rozmawialiśmy o planach na przyszłe lato. "
        "Dzieci chciały łowić ryby, ale wiatr był zbyt silny.",
        " ".join("".join(rng.choices(string.ascii_lowercase, k=6)) for _ in range(300)),
    ]
    labelled_rows = collect_sorted(
        queries.read_table(spark, sample_folder), "text", "lang"
    )
    short_rows = [
        (" ".join(text.split()[:n]), None)
        for text, _ in labelled_rows[100::50]
        for n in (1, 3, 9)
    ]
    clean_rows = [
        (text, lang)
        for text, lang in labelled_rows + short_rows
        if any(map(str.isalpha, text))
    ]
    rows = clean_rows + [
        (text, lang) for text in unknown_texts for lang in (None, "en")
    ]
    input_df = make_corpus_df(spark, [(id, *row) for id, row in enumerate(rows)])
    filtered_df = STAGES["language_id"](spark, input_df, "")
    assert collect_sorted(filtered_df, "doc_id") == [
        (id,) for id in range(len(clean_rows))
    ]


@pytest.mark.parametrize(
    ("name", "num_rows"),
    [
        ("language_id", 10),
        ("simhash_near_dedup", 9),
        ("substring_dedup", 13),
        ("secret_scans", 14),
    ],
)
def test_stage_preserves_schema_on_edge_cases(spark, name, num_rows):
    rows = [(id, text, "aa" if id else None) for id, text in make_edge_case_rows()]
    input_df = with_conflicting_columns(make_corpus_df(spark, rows))
    result_df = STAGES[name](spark, input_df, "")
    assert result_df.dtypes == input_df.dtypes
    result_rows = result_df.collect()
    assert len(result_rows) == num_rows and {
        value for row in result_rows for value in row[5:]
    } == {"mine"}
    assert all(row.n_chars == len(row.text or "") for row in result_rows)


def test_packs_all_edge_case_rows(spark):
    input_df = with_conflicting_columns(
        make_corpus_df(spark, [(*row, None) for row in make_edge_case_rows()])
    )
    pieces_df = STAGES["best_fit_packing"](spark, input_df, "")
    assert pieces_df.filter("piece = 0").count() == len(make_edge_case_rows())


def test_handles_empty_input(spark, tmp_path):
    make_corpus_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
