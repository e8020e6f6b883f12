import csv
import itertools
from pathlib import Path

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from feedlake.sources import metrics
from feedlake.sources.batch_files import BatchFiles
from feedlake.sources.catalog import append_runs
from feedlake.sources.scratch import materialize
from feedlake.sources.store import ConcurrentCommitError, Store, Table
from tests.building import make_df, collect_sorted, session_settings
from tests.measuring import jobs_started, unreadable

COUNTERS = Table("counters", "n bigint")
HISTORY = Table("history", "n bigint")
TAGGED_SCHEMA = "batch_tag string, n bigint, text string"


def create_numbers_df(spark, *values):
    return make_df(spark, "n bigint", [(value,) for value in values])


def test_multi_table_transaction_commits_atomically(spark, store):
    store.seed(COUNTERS, create_numbers_df(spark, 1))
    with store.transaction() as txn:
        txn.replace(COUNTERS, store.read(COUNTERS).selectExpr("n + 1 AS n"))
        txn.append(HISTORY, create_numbers_df(spark, 7))
        txn.finish("step", ["b"])
        pre_commit = Store(spark, store.root)
    post_commit = Store(spark, store.root)
    assert (
        collect_sorted(pre_commit.read(COUNTERS)),
        collect_sorted(pre_commit.read(HISTORY)),
    ) == ([(1,)], [])
    assert (
        collect_sorted(post_commit.read(COUNTERS)),
        collect_sorted(post_commit.read(HISTORY)),
    ) == ([(2,)], [(7,)])
    assert pre_commit.pending("step", "cbaa") == ["a", "b", "c"]
    assert post_commit.pending("step", "cbaa") == ["a", "c"]


def test_failed_transaction_rolls_back(spark, store):
    store.seed(COUNTERS, create_numbers_df(spark, 1))
    with pytest.raises(InterruptedError), store.transaction() as txn:
        txn.replace(COUNTERS, create_numbers_df(spark, 2))
        txn.finish("step", ["a"])
        raise InterruptedError
    for handle in (store, Store(spark, store.root)):
        assert collect_sorted(handle.read(COUNTERS)) == [(1,)]
        assert handle.pending("step", ["a"]) == ["a"]


def test_repeated_seed_and_empty_append_do_not_commit(spark, store):
    store.seed(COUNTERS, create_numbers_df(spark, 1))
    store.seed(COUNTERS, create_numbers_df(spark, 2))
    with store.transaction() as txn:
        txn.append(COUNTERS, create_numbers_df(spark))
    assert (store.version, collect_sorted(store.read(COUNTERS))) == (1, [(1,)])


def test_partitioned_table_reads_and_drops_only_requested_tags(spark, store):
    table = Table("runs", TAGGED_SCHEMA, by_tag=True)
    special_char_tag = "b c=%"
    for rows in (
        [("a", 1, ""), (special_char_tag, 2, None)],
        [],
        [(special_char_tag, 3, "x")],
    ):
        with store.transaction() as txn:
            txn.append(table, make_df(spark, TAGGED_SCHEMA, rows))
    assert (store.version, store.tags(table)) == (2, ["a", special_char_tag])
    assert collect_sorted(store.read(table, [special_char_tag, "z"])) == [
        (special_char_tag, 2, None),
        (special_char_tag, 3, "x"),
    ]
    assert len(store.read(table, ["a"]).inputFiles()) == 1
    with store.transaction() as txn:
        txn.drop_tags(table, [special_char_tag])
        assert (txn.read(table).count(), store.read(table).count()) == (1, 3)
    assert collect_sorted(Store(spark, store.root).read(table)) == [("a", 1, "")]


def test_copy_overwrites_only_requested_partitions_present_in_source(spark, tmp_path):
    source = BatchFiles(spark, str(tmp_path / "source"), TAGGED_SCHEMA)
    target = BatchFiles(spark, str(tmp_path / "copy"), TAGGED_SCHEMA, "csv")
    target.replace(make_df(spark, TAGGED_SCHEMA, [(tag, 1, "old") for tag in "abc"]))
    target.copy_from(source, [])
    source.replace(make_df(spark, TAGGED_SCHEMA, [(tag, 2, 'new\n"') for tag in "ab"]))
    target.copy_from(source, ["a", "c"])
    assert collect_sorted(target.read()) == [
        ("a", 2, 'new\n"'),
        ("b", 1, "old"),
        ("c", 1, "old"),
    ]


def test_concurrent_commit_is_rejected(spark, store):
    concurrent_store = Store(spark, store.root)
    store.seed(COUNTERS, create_numbers_df(spark, 1))
    with pytest.raises(ConcurrentCommitError):
        concurrent_store.seed(COUNTERS, create_numbers_df(spark, 2))
    assert collect_sorted(Store(spark, store.root).read(COUNTERS)) == [(1,)]


@pytest.mark.parametrize("file_format", ["csv", "json", "parquet"])
def test_partition_overwrite_preserves_other_partitions(spark, tmp_path, file_format):
    files = BatchFiles(spark, str(tmp_path / "files"), TAGGED_SCHEMA, file_format)
    assert collect_sorted(files.read()) == []
    files.replace(make_df(spark, TAGGED_SCHEMA, [(tag, 1, "old") for tag in "abbc"]))
    files.replace(
        make_df(spark, TAGGED_SCHEMA, [("b", 2, "new")]), tags=["b", "c", "d"]
    )
    assert collect_sorted(files.read()) == [("a", 1, "old"), ("b", 2, "new")]
    assert collect_sorted(files.read(["b", "z"])) == [("b", 2, "new")]


# Generate strings biased towards characters that have special meaning in CSV.
SPECIAL_CHARS = '"\\,\r\n\t #\0\ufeffa'
ADVERSARIAL_TEXT_STRATEGY = st.text(
    st.sampled_from(SPECIAL_CHARS) | st.characters(codec="utf-8")
)


@settings(max_examples=8, deadline=None, derandomize=True)
@given(st.lists(ADVERSARIAL_TEXT_STRATEGY, min_size=150, max_size=150))
@example(list(map("".join, itertools.product([*SPECIAL_CHARS, ""], repeat=3))))
def test_csv_round_trips_arbitrary_text_in_spark_and_python(
    spark, tmp_path_factory, texts
):
    texts = [*texts, "NA", "null", '""', "\r", "\r\n", "x" * 100_000]
    files = BatchFiles(spark, str(tmp_path_factory.mktemp("csv")), TAGGED_SCHEMA, "csv")
    files.replace(
        make_df(spark, TAGGED_SCHEMA, [("t", n, text) for n, text in enumerate(texts)])
    )
    assert collect_sorted(files.read(), "n", "text") == [
        (n, text or None) for n, text in enumerate(texts)
    ]
    read_by_python = {}
    for path in Path(files.folder("t")).glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as csv_file:
            read_by_python |= {
                int(row["n"]): row["text"] for row in csv.DictReader(csv_file)
            }
    assert read_by_python == dict(enumerate(texts))


def test_append_runs_is_idempotent_and_preserves_duplicate_rows(spark, tmp_path):
    first_batch = [("a", 1, "x")] * 2
    second_batch = [("b", 2, None)]
    for rows in (first_batch, first_batch + second_batch, second_batch):
        append_runs(
            make_df(spark, TAGGED_SCHEMA, rows),
            "default.appended",
            str(tmp_path / "table"),
        )
    assert (
        collect_sorted(spark.table("appended"), "batch_tag", "n", "text")
        == first_batch + second_batch
    )


def test_append_runs_recovers_partitions_of_dropped_table(spark, tmp_path):
    rows = [(f"2025-02-01-1{n}", n, "x") for n in range(2)]
    location = str(tmp_path / "table")
    append_runs(make_df(spark, TAGGED_SCHEMA, rows[:1]), "forgotten", location)
    spark.sql("DROP TABLE forgotten")
    append_runs(make_df(spark, TAGGED_SCHEMA, rows), "forgotten", location)
    assert collect_sorted(spark.table("forgotten"), "batch_tag", "n", "text") == rows


def test_append_runs_evolves_schema_without_reading_existing_files(spark, tmp_path):
    location = str(tmp_path / "it's here")
    special_char_column = "spam, `or`.ham"
    append_runs(make_df(spark, TAGGED_SCHEMA, [("a:1", 1, "x")]), "evolving", location)
    rows = [(2, 0.5, "b"), (2, 0.5, "a:1")]
    evolved_df = make_df(spark, "N bigint, spam double, batch_tag string", rows)
    with unreadable(spark.table("evolving").inputFiles()):
        append_runs(
            evolved_df.withColumnRenamed("spam", special_char_column),
            "evolving",
            location,
        )
    with unreadable(spark.table("evolving").inputFiles()):
        spark.sql("DROP TABLE evolving")
        append_runs(spark.sql("SELECT 3 AS n, 'c' AS batch_tag"), "evolving", location)
    assert spark.table("evolving").columns == [
        "n",
        "text",
        special_char_column,
        "batch_tag",
    ]
    expected = [(1, "x", None, "a:1"), (2, None, 0.5, "b"), (3, None, None, "c")]
    assert collect_sorted(spark.table("evolving")) == expected
    with pytest.raises(TypeError, match="stored as bigint, but comes as double"):
        append_runs(
            spark.sql("SELECT 3.5D AS n, 'd' AS batch_tag"), "evolving", location
        )


def test_append_runs_registers_external_partitions_and_merges_schemas(spark, tmp_path):
    create_numbers_df(spark, 1).write.parquet(f"{tmp_path}/batch_tag=a")
    make_df(spark, "text string", [("x",)]).write.parquet(f"{tmp_path}/batch_tag=b")
    append_runs(
        make_df(spark, TAGGED_SCHEMA, [("b", 2, "y"), ("c", 3, "z")]),
        "adopted",
        str(tmp_path),
    )
    expected = [("a", 1, None), ("b", None, "x"), ("c", 3, "z")]
    assert collect_sorted(spark.table("adopted"), "batch_tag", "n", "text") == expected


def test_purge_deletes_only_stale_versions_written_by_current_process(spark, store):
    table_dir = Path(store.root, COUNTERS.name)
    with store.transaction() as txn:
        txn.replace(COUNTERS, create_numbers_df(spark, 1))
        txn.copy(COUNTERS, HISTORY)
    (shared_dir,) = table_dir.iterdir()
    (external_dir := table_dir / f"0000000001-{'0' * 32}").mkdir()
    for value in (2, 3):
        store.replace(COUNTERS, create_numbers_df(spark, value))
    assert set(map(Path, store.purge(COUNTERS.name))) == {shared_dir, external_dir}
    assert set(table_dir.iterdir()) == {
        shared_dir,
        external_dir,
        table_dir / store.folders(COUNTERS)[0],
    }
    assert (
        collect_sorted(store.read(COUNTERS)),
        collect_sorted(store.read(HISTORY)),
    ) == ([(3,)], [(1,)])


def test_append_runs_single_spark_job_and_logs_row_count(spark, store, caplog):
    df = create_numbers_df(spark, 1, 2)
    with jobs_started(spark) as jobs, caplog.at_level("INFO", "feedlake"):
        with store.transaction() as txn:
            txn.append(HISTORY, df)
    assert len(jobs) == 1 and "wrote 2 rows to history" in caplog.text


def test_observed_metrics_are_recomputed_on_timeout(spark, monkeypatch):
    monkeypatch.setattr(metrics, "_PATIENCE_SECONDS", 0)
    assert metrics.ObservedMetrics(create_numbers_df(spark, 1, 2)).figures == {
        "rows": 2
    }


def test_materialize_writes_to_configured_checkpoint_dir(spark, tmp_path):
    allow_core_confs = {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    with (
        session_settings(spark, allow_core_confs),
        session_settings(spark, {"spark.checkpoint.dir": str(tmp_path)}),
    ):
        materialized_df = materialize(create_numbers_df(spark, 1), "kept")
    assert collect_sorted(materialized_df) == [(1,)]
    assert all(str(tmp_path) in path for path in materialized_df.inputFiles())
