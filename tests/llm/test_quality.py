import random

import pytest

from feedlake.llm import quality, queries
from tests.building import collect_sorted
from tests.llm import brute_force
from tests.llm.corpus import (
    assert_preserves_columns,
    assert_no_python_udfs,
    make_documents_df,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

BASE_METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]
CLEAN_TEXT = generate_text(100, "clean")
# Synthetic low-quality texts, each designed to fail one rule.
LOW_QUALITY_TEXTS = {
    "too_few_words": generate_text(19, "short"),
    "repeated_passages": f"{CLEAN_TEXT} {CLEAN_TEXT}",
    "symbol_heavy": CLEAN_TEXT.replace(" ", "# ", 11),
    "duplicate_lines": CLEAN_TEXT + "\nhome\nmenu" * 3,
    "short_words": " ".join("abcdefghijklmnopqrstuvwxyz"),
    "long_words": CLEAN_TEXT.replace(" ", "abcdefghijklmnop "),
    "few_letters": " ".join(map(str, range(100, 140))),
    "shouting": CLEAN_TEXT.upper(),
    "stuttering": " ".join(f"{word} {word}" for word in CLEAN_TEXT.split()),
}


def test_sample_corpus_matches_brute_force_and_labels(spark, sample_folder):
    texts = dict(
        collect_sorted(queries.read_table(spark, sample_folder), "doc_id", "text")
    )
    labels = dict(
        collect_sorted(
            queries.read_table(spark, sample_folder, "labels"), "doc_id", "quality"
        )
    )
    results = queries.quality_verdicts(spark, sample_folder).collect()
    assert sorted(row.doc_id for row in results) == sorted(texts)
    for row in results:
        assert row[1:6] == brute_force.quality_counts(texts[row.doc_id])
        assert row.base_failed == (
            row.n_words < 20 or 100 * row.n_repeat_words > 30 * row.n_words
        )
        assert not (row.base_failed and row.kept)
    eval_rows = [row for row in results if row.doc_id in labels and not row.base_failed]
    assert sum(row.kept == labels[row.doc_id] for row in eval_rows) >= 0.99 * len(
        eval_rows
    )


def test_metrics_match_brute_force_on_edge_cases_and_overlapping_repeats(spark):
    rng = random.Random(1)
    parts = ["a ", "b ", "#\n", "\r"]
    random_texts = ["".join(rng.choices(parts, [9, 9, 2, 1], k=n)) for n in range(90)]
    rows = [
        *make_edge_case_rows(),
        *enumerate(["a " * 8, "a " * 9, "x\n \n \nx\nx ", *random_texts]),
    ]
    metrics_df = quality.evaluate_rules(make_documents_df(spark, rows))
    expected = sort_rows((id, *brute_force.quality_counts(text)) for id, text in rows)
    assert collect_sorted(metrics_df, "doc_id", *BASE_METRIC_COLUMNS) == expected
    assert_no_python_udfs(metrics_df)


def test_policies_and_ablations_run_on_persisted_ledger(spark, tmp_path):
    texts = [
        *LOW_QUALITY_TEXTS.values(),
        CLEAN_TEXT,
        LOW_QUALITY_TEXTS["symbol_heavy"].upper(),
        LOW_QUALITY_TEXTS["shouting"],
    ]
    quality.write_quality_ledger(
        make_documents_df(spark, list(enumerate(texts))), str(tmp_path / "ledger")
    )
    ledger_df = spark.read.parquet(str(tmp_path / "ledger"))
    assert "text" not in ledger_df.columns

    strict_rows = collect_sorted(
        quality.apply_policy(ledger_df), "doc_id", "kept", "sole_cause"
    )
    assert [row[2] for row in strict_rows] == [
        *LOW_QUALITY_TEXTS,
        None,
        None,
        "shouting",
    ]
    assert [id for id, kept, _ in strict_rows if kept] == [9]
    lenient_df = quality.apply_policy(ledger_df, quality.BASE_POLICY)
    assert collect_sorted(
        lenient_df.filter("NOT kept"), "doc_id", "policy_version"
    ) == [(0, 1), (1, 1)]

    ablations = quality.compute_ablations(
        ledger_df, [quality.BASE_POLICY, quality.STRICT_POLICY]
    ).collect()
    stats_by_rule = {row[:2]: row[2:] for row in ablations}
    assert len(stats_by_rule) == 2 + len(LOW_QUALITY_TEXTS)
    assert stats_by_rule[1, "too_few_words"] == (1, 1, 19, 0)
    assert stats_by_rule[2, "shouting"] == (
        3,
        2,
        200,
        quality.STRICT_POLICY.bits()["symbol_heavy"],
    )


def test_bitmask_supports_63_rules_and_rejects_extra_or_unknown_rules(spark):
    docs_df = make_documents_df(spark, [(1, "a b")])
    rules = {f"r{n}": f"n_words < {n}" for n in range(63)}
    assert quality.evaluate_rules(docs_df, rules).first().failure_bits == 2**63 - 8
    with pytest.raises(ValueError, match="room"):
        quality.evaluate_rules(docs_df, rules | {"more": "true"})
    with pytest.raises(ValueError, match="unknown"):
        quality.STRICT_POLICY.bits(rules)


def test_handles_empty_input(spark):
    ledger_df = quality.write_quality_ledger(make_documents_df(spark, []))
    assert (
        quality.apply_policy(ledger_df).count()
        == quality.compute_ablations(ledger_df).count()
        == 0
    )


def test_preserves_input_columns(spark):
    input_df = with_conflicting_columns(make_documents_df(spark, [(1, "a")]))
    added_columns = [
        *BASE_METRIC_COLUMNS,
        "n_lines",
        "n_letters",
        "n_capitals",
        "n_echoes",
        "failure_bits",
    ]
    assert_preserves_columns(input_df, quality.evaluate_rules(input_df), added_columns)
