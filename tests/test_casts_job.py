"""Tests for the stored output and idempotency of the two-hourly casts job and its steps."""

from contextlib import suppress
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql.functions import isnull, lit, when

from feedlake.cli import main
from feedlake.operators.runs import Run
from feedlake.plans import counters, landing, tables
from feedlake.plans.bot_engagement import refresh_bot_engagement
from feedlake.plans.casts_job import CastsJob
from feedlake.plans.features import label_files
from feedlake.plans.live_tables import update_live_tables
from feedlake.plans.progress import sync_source_changes
from feedlake.plans.publishing import publish_feature_files, worker_files
from feedlake.queries.casts import casts_csv_roundtrip, table_append_sink
from feedlake.sources.saved_queries import fetch_saved_query, run_saved_query
from feedlake.sources.store import Store
from feedlake.sources.warehouse import SCHEMAS
from tests.building import (
    HOUR,
    MINUTE,
    NOON,
    NOON_TAG,
    MICROSECOND,
    make_action,
    cast,
    make_feature_row,
    make_df,
    make_model_vector,
    make_reaction,
    collect_sorted,
    make_vector,
    write_warehouse,
)
from tests.measuring import jobs_started

BOT_FID = 9


@pytest.fixture
def warehouse(warehouse_of):
    in_window = [
        cast("a", text="is the sky blue?", parent_url="u", root_parent_url="u"),
        cast("b", NOON + 2 * HOUR - MICROSECOND, text="<nil>", parent_hash="old"),
    ]
    return warehouse_of(
        casts=[*in_window, in_window[0], cast("old", NOON - 73 * HOUR, BOT_FID)],
        reactions=[make_reaction(1, "old", NOON - MICROSECOND)] * 2
        + [make_reaction(2, "old", NOON)],
        cast_embeddings=[("a", make_vector(1))],
        model_vectors=[
            make_model_vector("category", 4, make_vector(2)),
            make_model_vector("score", 0, make_vector(3)),
        ],
        channels=[("sky", "u")],
        scheduled_actions=[
            make_action(1, "sky", 4, 10),
            make_action(2, "sky", count=None),
            make_action(3),
        ],
        bot_casts=[(1, BOT_FID, "old", None, 50, 50), (2, BOT_FID, "a", 50, 50, 50)],
    )


def assert_noon_was_processed_once(spark, root):
    store = Store(spark, root)
    assert collect_sorted(landing.cast_files(spark, root).read(), "hash") == [
        ("a",),
        ("a",),
        ("b",),
    ]
    features = spark.read.parquet(f"{root}/enriched_casts")
    assert collect_sorted(features, "hash", "lang", "category", "scores") == [
        ("a", "en", 4, {"score0": 3.0}),
        ("b", "und", None, None),
    ]
    counts = collect_sorted(store.read(tables.SCHEDULED_ACTIONS), "id", "count_casts")
    assert counts == [(1, 12), (2, None), (3, 0)]
    assert collect_sorted(
        store.read(tables.CHANNEL_COUNTS), "channel", "num_casts"
    ) == [("sky", 1)]
    assert collect_sorted(store.read(tables.CATEGORY_COUNTS), "category") == [
        (None,),
        (4,),
    ]
    metrics = collect_sorted(
        store.read(tables.BOT_CASTS), "id", "num_replies", "num_likes", "num_recasts"
    )
    assert metrics == [(1, 0, 1, 0), (2, 50, 50, 50)]
    labels = [
        ("a", "in_channel"),
        ("a", "question"),
        ("b", "reply"),
        ("b", "uncategorised"),
    ]
    assert collect_sorted(label_files(spark, root).read(), "hash", "label") == labels


def test_processes_exactly_once_when_interrupted_before_each_commit(
    spark, warehouse, store
):
    original_commit = Store._commit
    attempted_versions = set()

    def fail_first_attempt(self, state):
        if self.version not in attempted_versions:
            attempted_versions.add(self.version)
            raise InterruptedError
        original_commit(self, state)

    with patch.object(Store, "_commit", fail_first_attempt):
        for _ in range(20):
            job = CastsJob(warehouse, Store(spark, store.root), min_rows=3)
            with suppress(InterruptedError):
                job.run(NOON + 45 * MINUTE)
                break
    assert len(attempted_versions) > 6
    assert job.run(NOON)
    assert job.store.version == len(attempted_versions)
    assert_noon_was_processed_once(spark, store.root)


def test_cli_reports_undersized_window_and_backfills_range(spark, warehouse, store):
    path_args = ["--warehouse", warehouse.root, "--store", store.root]
    assert (
        main(["window-run", *path_args, "--logical-date", "2025-02-01T13:45+01:00"])
        == 1
    )
    failed_store = Store(spark, store.root)
    assert collect_sorted(failed_store.read(tables.WINDOW_SIZES)) == [
        (NOON_TAG, 3, False)
    ]
    assert not Path(store.root, "casts").exists() and not failed_store.has(
        tables.CHANNEL_COUNTS
    )

    range_args = ["--start", "2025-02-01", "--end", "2025-02-01T12:01"]
    assert (
        main(["backfill", *path_args, *range_args, "--min-rows", "3", "--event-index"])
        == 0
    )
    report = CastsJob(warehouse, Store(spark, store.root)).report()
    assert collect_sorted(report) == [(NOON_TAG, 3, True, 2, 1, 1, 1, 1)]
    assert_noon_was_processed_once(spark, store.root)


def test_retry_reuses_landed_data_and_ignores_late_casts(spark, warehouse, store):
    publish_failure = patch.object(CastsJob, "publish", side_effect=InterruptedError)
    with publish_failure, suppress(InterruptedError):
        CastsJob(warehouse, store, min_rows=3).run(NOON)
    rows_by_table = {
        name: warehouse.raw(name).toArrow().to_pylist() for name in SCHEMAS
    }
    rows_by_table["casts"] += [
        cast(cast_hash, parent_url="u") for cast_hash in ("late", "later")
    ]
    write_warehouse(Path(warehouse.root), **rows_by_table)
    retry = CastsJob(warehouse, Store(spark, store.root), min_rows=3)
    assert retry.run(NOON)
    assert collect_sorted(retry.report()) == [(NOON_TAG, 3, True, 2, 1, 1, 1, 1)]
    assert_noon_was_processed_once(spark, store.root)


def test_custom_embedder_determines_category_in_feature_table(spark, warehouse, store):
    def embedder(casts):
        embedding = when(isnull("text"), lit(make_vector(5.0))).otherwise(
            lit(make_vector())
        )
        return casts.withColumn("embedding", embedding.cast("array<float>"))

    job = CastsJob(
        warehouse, store, min_rows=1, embedder=embedder, feature_table="own_features"
    )
    for logical_date in (NOON, NOON + HOUR, NOON):
        assert job.run(logical_date)
    assert collect_sorted(
        spark.table("own_features"), "batch_tag", "hash", "category", "scores"
    ) == [
        (NOON_TAG, "a", None, {"score0": 0.0}),
        (NOON_TAG, "b", 4, {"score0": 15.0}),
        ("2025-02-01-13", "b", 4, {"score0": 15.0}),
    ]
    assert collect_sorted(store.read(tables.SCHEDULED_ACTIONS))[0] == (1, "sky", 4, 13)
    query_params = {
        "ts_from": str(NOON),
        "ts_to": str(NOON + HOUR),
        "feature_table": "own_features",
    }
    counts = run_saved_query(warehouse, "category_activity", query_params)
    assert collect_sorted(counts) == [(NOON_TAG, None, 1)]


def test_syncs_action_inserts_updates_resets_and_deletes(spark, store):
    def sync_and_collect(*rows):
        sync_source_changes(
            store,
            tables.SCHEDULED_ACTIONS,
            make_df(spark, "scheduled_actions", rows),
            "id",
        )
        return collect_sorted(
            store.read(tables.SCHEDULED_ACTIONS), "id", "count_channel", "count_casts"
        )

    initial = [make_action(action_id, "sky", count=5) for action_id in range(5)]
    sync_and_collect(*initial)
    incremented_df = store.read(tables.SCHEDULED_ACTIONS).withColumn(
        "count_casts", lit(8)
    )
    store.replace(tables.SCHEDULED_ACTIONS, incremented_df.filter("id != 4"))
    edited = [
        initial[0],
        make_action(1, "sea", count=5),
        make_action(2, "sky"),
        initial[4],
    ]
    edited.append(make_action(9, count=None))
    expected = [(0, "sky", 8), (1, "sea", 8), (2, "sky", 0), (9, None, None)]
    assert sync_and_collect(*edited) == sync_and_collect(*edited) == expected
    assert store.version == 3


def test_live_table_updates_apply_on_top_of_external_changes(
    spark, warehouse_of, store
):
    runs = [Run.at(NOON + n * HOUR, NOON + (n + 3) * HOUR) for n in (0, 2)]
    casts = [
        cast(f"h{n}", NOON + n * HOUR, parent_url=url) for n, url in enumerate("uuuv")
    ]
    casts += [cast(f"old{n}", NOON - n * HOUR, BOT_FID) for n in (73, 71)]
    warehouse = warehouse_of(
        casts=casts,
        reactions=[
            make_reaction(n, f"old{age}", NOON - HOUR)
            for n, age in enumerate((73, 71, 71))
        ],
        feature_rows=[
            make_feature_row(n, f"h{n}", runs[n > 0].tag, category="4")
            for n in range(4)
        ],
        channels=[("sky", "u"), ("sea", "v")],
    )

    def overwrite_table(table, rows):
        Store(spark, store.root).replace(table, make_df(spark, table.name, rows))

    overwrite_table(
        tables.SCHEDULED_ACTIONS,
        [make_action(action_id, "sky", count=10) for action_id in range(4)],
    )
    overwrite_table(tables.BOT_CASTS, [(1, BOT_FID, "old73", 9, 9, 9)])
    first_store = update_live_tables(warehouse, store.root, runs[:1])
    assert (
        collect_sorted(first_store.read(tables.SCHEDULED_ACTIONS), "count_casts")
        == [(12,)] * 4
    )
    assert collect_sorted(first_store.read(tables.BOT_CASTS), "num_likes") == [(1,)]

    # Action 0 is deleted, 1 is unchanged, 2 changes channel and category, 3 is reset and 4 is new.
    edited = [
        make_action(1, "sky", count=12),
        make_action(2, "sea", 4, 12),
        make_action(3, "sky"),
    ]
    overwrite_table(
        tables.SCHEDULED_ACTIONS, [*edited, make_action(4, category=4, count=100)]
    )
    overwrite_table(
        tables.BOT_CASTS, [(1, BOT_FID, "old73", 0, 50, 0), (2, BOT_FID, "old71")]
    )
    final_store = update_live_tables(warehouse, store.root, runs)
    counts = collect_sorted(
        final_store.read(tables.SCHEDULED_ACTIONS), "id", "count_casts"
    )
    assert counts == [(1, 13), (2, 16), (3, 1), (4, 103)]
    assert collect_sorted(final_store.read(tables.BOT_CASTS), "id", "num_likes") == [
        (1, 50),
        (2, 2),
    ]
    history = [(runs[0], "sky", 2), (runs[1], "sea", 1), (runs[1], "sky", 1)]
    expected = [
        (run.tag, channel, run.started_at, count) for run, channel, count in history
    ]
    assert collect_sorted(final_store.read(tables.CHANNEL_COUNTS)) == expected
    assert collect_sorted(
        final_store.read(tables.CATEGORY_COUNTS), "category", "num_casts"
    ) == [(4, 1), (4, 3)]


def test_query_command_writes_named_query_result(spark, warehouse, tmp_path):
    output = str(tmp_path / "result")
    path_args = ["--warehouse", warehouse.root, "--output", output]
    assert main(["query", "late_casts_audit", *path_args]) == 0
    assert collect_sorted(spark.read.parquet(output), "num_casts") == [(1,), (2,)]


def test_lands_only_windows_with_at_least_1000_rows(spark, tmp_path):
    casts = make_df(
        spark, "casts", [cast("a")] * 1_000 + [cast("b", NOON + 2 * HOUR)] * 999
    )
    runs = [Run.at(NOON + n * HOUR) for n in (0, 2, 4)]
    sizes = landing.check_sizes(casts, runs)
    assert collect_sorted(sizes, "num_rows", "passed") == [
        (0, False),
        (999, False),
        (1_000, True),
    ]
    files = landing.cast_files(spark, str(tmp_path))
    for _ in range(2):
        landing.land_casts(files, casts, landing.passing_runs(runs, sizes))
    assert collect_sorted(files.read(), "batch_tag") == [(NOON_TAG,)] * 1_000


def test_overlapping_runs_are_each_counted_once_in_any_order(warehouse, store):
    store.seed(tables.SCHEDULED_ACTIONS, warehouse.table("scheduled_actions"))
    earlier = Run.at(NOON - HOUR, NOON)
    later = Run.at(NOON, NOON + HOUR)
    for runs in ([later, later], [earlier, later], [earlier]):
        counters.apply_channel_counts(
            store, *warehouse.tables("casts", "channels"), runs
        )
    history = [(run.tag, "sky", run.started_at, 1) for run in (earlier, later)]
    assert collect_sorted(store.read(tables.CHANNEL_COUNTS)) == history
    assert collect_sorted(store.read(tables.SCHEDULED_ACTIONS))[0] == (1, "sky", 4, 12)


def test_bot_metrics_use_latest_run_when_applied_out_of_order(warehouse, store):
    store.seed(tables.BOT_CASTS, warehouse.table("bot_casts"))
    inputs = warehouse.tables("casts", "reactions")
    files = store.read(tables.BOT_CASTS).inputFiles()
    refresh_bot_engagement(store, *inputs, [Run.at(NOON + 9 * HOUR)])
    assert store.read(tables.BOT_CASTS).inputFiles() == files
    for run in (Run.at(NOON + HOUR), Run.at(NOON)):
        refresh_bot_engagement(store, *inputs, [run])
    assert collect_sorted(store.read(tables.BOT_ENGAGEMENT), "num_likes") == [
        (1,),
        (2,),
    ]
    assert collect_sorted(store.read(tables.BOT_CASTS), "id", "num_likes") == [
        (1, 2),
        (2, 50),
    ]


def test_merge_late_counts_is_idempotent(spark, store):
    late_arrival = NOON + 165 * MINUTE
    rows = [
        cast("a", parent_url="u"),
        cast("b", parent_url="u", received_at=late_arrival),
    ]
    inputs = make_df(spark, "casts", rows * 2), make_df(
        spark, "channels", [("sky", "u")]
    )
    for _ in range(2):
        counters.record_on_time_counts(store, *inputs)
        counters.merge_late_counts(store, *inputs)
    assert collect_sorted(counters.get_corrected_history(store)) == [
        (NOON_TAG, "sky", 1, 2, "updated")
    ]


def test_merge_late_counts_rewrites_only_affected_windows(spark, store):
    rows = [cast(f"h{n}", NOON + n * HOUR, parent_url="u") for n in (0, 2)]
    rows.append(cast("late", parent_url="u", received_at=NOON + 9 * HOUR))
    inputs = make_df(spark, "casts", rows), make_df(spark, "channels", [("sky", "u")])
    counters.record_on_time_counts(store, *inputs)
    files_before = set(store.read(tables.CHANNEL_ARRIVALS).inputFiles())
    counters.merge_late_counts(store, *inputs)
    (unchanged_file,) = files_before & set(
        store.read(tables.CHANNEL_ARRIVALS).inputFiles()
    )
    assert "2025-02-01-14" in unchanged_file
    assert collect_sorted(counters.get_corrected_history(store), "change") == [
        ("kept",),
        ("updated",),
    ]


def test_csv_roundtrip_preserves_empty_hash(spark, warehouse_of):
    warehouse = warehouse_of(casts=[cast("")])
    assert collect_sorted(casts_csv_roundtrip(spark, warehouse.root), "hash") == [("",)]


def test_appends_feature_files_to_table_once_per_run(spark, warehouse_of):
    rows = [
        make_feature_row(n, f"h{n}", f"t{n}", category=None if n == 1 else "4")
        for n in range(3)
    ]
    for batch in (rows[:2], rows):
        counts = table_append_sink(
            spark, warehouse_of(feature_rows=batch).root, "worker_features"
        )
    assert collect_sorted(counts) == [("t0", 4, 1), ("t1", None, 1), ("t2", 4, 1)]
    assert spark.table("worker_features").count() == 3


def test_rejected_feature_file_is_reported_and_can_be_corrected(spark, store):
    valid_batch = [
        make_feature_row(1, "a", "t1", "3.7", category="2.0"),
        make_feature_row(2, "a", "t1", lang=""),
    ]
    files = worker_files(spark, store.root)
    command = ["publish-features", "--store", store.root, "--tags", "t1", "t2"]
    invalid_batch = [
        make_feature_row(3, "b", "t2"),
        make_feature_row(4, "c", "t2", topic="2.5"),
    ]
    files.replace(make_df(spark, "feature_rows", valid_batch + invalid_batch))
    assert main(command) == main(command) == 1
    store = Store(spark, store.root)
    published = [(1, "t1", "a", 3, None, 2, None), (2, "t1", "a", 1, None, None, None)]
    assert collect_sorted(store.read(tables.PUBLISHED_FEATURES)) == published
    assert collect_sorted(
        store.read(tables.REJECTED_FEATURE_ROWS), "row_id", "topic"
    ) == [(4, "2.5")]

    files.replace(make_df(spark, "feature_rows", invalid_batch[:1]))
    publish_feature_files(store, files.paths())
    assert collect_sorted(store.read(tables.PUBLISHED_FEATURES), "row_id") == [
        (1,),
        (2,),
        (3,),
    ]
    assert collect_sorted(store.read(tables.REJECTED_FEATURE_ROWS)) == []
    assert collect_sorted(store.read(tables.FEATURE_FILE_REPORTS), "valid") == [
        (True,),
        (True,),
    ]


def test_fetch_saved_query_logs_row_count_without_extra_job(spark, warehouse, caplog):
    query_params = {"ts_from": "2025-02-01", "ts_to": "2025-02-02"}
    with jobs_started(spark) as job_ids, caplog.at_level("INFO", "feedlake"):
        run_saved_query(warehouse, "casts_in_window", query_params)
        fetched = fetch_saved_query(warehouse, "casts_in_window", query_params)
    assert len(job_ids) == 1 and "casts_in_window fetched 3 rows" in caplog.text
    assert collect_sorted(fetched, "hash") == [("a",), ("a",), ("b",)]


@pytest.mark.parametrize(
    ("name", "parameters", "message"),
    [
        ("nothing", {}, "no saved query"),
        ("casts_in_window", {}, "missing parameters: ts_to"),
        ("casts_in_window", {"ts_to": "2026-01-01", "limit": 1}, "unknown parameter"),
        (
            "casts_in_window",
            {"ts_to": "2026-01-01", "fid": "1 OR true"},
            "cannot be a str",
        ),
        ("casts_in_window", {"ts_to": "2026-01-01' OR '1'='1"}, "CAST_INVALID_INPUT"),
    ],
)
def test_saved_queries_reject_invalid_requests(warehouse, name, parameters, message):
    with pytest.raises(Exception, match=message):
        fetch_saved_query(warehouse, name, {"ts_from": "2025-01-01", **parameters})
