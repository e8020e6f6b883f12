"""Verify that streaming results are independent of batching and restarts, and state is evicted."""

import itertools
from contextlib import suppress
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from feedlake.cli import main
from feedlake.plans.tables import SCHEDULED_ACTIONS
from feedlake.queries.definitions import load_definition
from feedlake.queries.registry import QUERIES
from feedlake.sources.store import Store
from feedlake.sources.warehouse import Warehouse
from feedlake.streaming import categories, engagement, ingest, windows
from feedlake.streaming.inbox import Inbox
from feedlake.streaming.jobs import StreamJobs
from feedlake.streaming.replay import Replay, catch_up
from tests.building import (
    HOUR,
    MINUTE,
    NOON,
    NOON_TAG,
    make_action,
    cast,
    make_df,
    make_model_vector,
    make_reaction,
    collect_sorted,
    session_settings,
    make_vector,
)
from tests.comparing import assert_same_rows, run_sql


@pytest.fixture(autouse=True)
def few_state_stores(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture
def deliver(spark, store, tmp_path, warehouse_of):
    """Return a function that feeds rows, keyed by table, to a streaming job as its next batch."""
    warehouse = warehouse_of(
        channels=[("sky", "u")],
        scheduled_actions=[make_action(1, "sky")],
        model_vectors=[make_model_vector("category", 4, make_vector(1))],
    )
    inbox = Inbox(spark, str(tmp_path / "inbox"))

    def run_batch(build_job, **rows_by_table):
        for table, rows in rows_by_table.items():
            make_df(spark, table, rows).write.parquet(
                inbox.folder(table), mode="append"
            )
        catch_up(build_job(StreamJobs(warehouse, inbox.stream, store)))

    return run_batch


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name.startswith("stream_")]
)
def test_replaying_uncheckpointed_batch_is_idempotent(spark, awkward_folder, name):
    original_foreach_batch = DataStreamWriter.foreachBatch
    written_batch_ids = []

    def foreach_batch_failing_once(writer, write_batch):
        def write_then_crash(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            written_batch_ids.append(batch_id)
            if len(written_batch_ids) == 1:
                raise InterruptedError

        return original_foreach_batch(writer, write_then_crash)

    def catch_up_with_restart(job):
        if not written_batch_ids:
            with suppress(StreamingQueryException):
                catch_up(job)
        catch_up(job)

    with (
        patch.object(DataStreamWriter, "foreachBatch", foreach_batch_failing_once),
        patch("feedlake.streaming.replay.catch_up", catch_up_with_restart),
    ):
        result = QUERIES[name](spark, awkward_folder).toArrow()
    assert written_batch_ids[:3] == [0, 0, 1]
    assert_same_rows(result, run_sql(load_definition(name), awkward_folder))


@pytest.mark.parametrize("order", [("casts", "reactions"), ("reactions", "casts")])
def test_engagement_counts_are_independent_of_stream_arrival_order(
    spark, awkward_folder, store, order
):
    replay = Replay(Warehouse(spark, awkward_folder), instalments=2)
    casts_df = replay.stream("casts")
    reactions_df = replay.stream("reactions")
    job = engagement.count_engagement(casts_df, reactions_df, store)
    for table, batch_index in itertools.product(order, range(2)):
        replay.deliver(table, batch_index)
        catch_up(job)
    counts = engagement.engagement_counts(Store(spark, store.root)).toArrow()
    assert_same_rows(
        counts, run_sql(load_definition("stream_cast_engagement"), awkward_folder)
    )


def test_finalized_casts_and_expired_reactions_are_evicted_from_state(
    spark, store, tmp_path
):
    now = NOON + 98 * HOUR + engagement.MAX_OUT_OF_ORDERNESS
    rows_by_table = {
        "casts": [cast("settled"), cast("open", NOON + 2 * HOUR), cast("new", now)],
        "reactions": [
            make_reaction(1, "settled"),
            make_reaction(2, "never"),
            make_reaction(3, "soon", now),
        ],
    }
    for table, rows in rows_by_table.items():
        make_df(spark, table, rows).write.parquet(str(tmp_path / table))
    path_args = [
        "--warehouse",
        "unused",
        "--inbox",
        str(tmp_path),
        "--store",
        store.root,
    ]
    assert main(["stream", "cast_engagement", *path_args]) == 0
    state = Store(spark, store.root)
    assert collect_sorted(
        state.read(engagement.FINALIZED_CASTS), "hash", "num_likes"
    ) == [("settled", 1)]
    assert collect_sorted(state.read(engagement.OPEN_CASTS), "hash") == [
        ("new",),
        ("open",),
    ]
    assert collect_sorted(state.read(engagement.PENDING_REACTIONS), "hash") == [
        ("soon",)
    ]


def test_closed_windows_are_evicted_from_state_but_retained_in_output(
    spark, store, tmp_path
):
    inbox = Inbox(spark, str(tmp_path))
    rows = [cast(f"h{n}", NOON + 2 * n * HOUR, parent_url="u") for n in range(30)]
    make_df(spark, "casts", rows).write.parquet(inbox.folder("casts"))
    job = windows.count_channel_windows(inbox.stream("casts"), store.root)
    query = job.trigger(availableNow=True).start()
    query.awaitTermination()
    assert [state.numRowsTotal <= 3 for state in query.lastProgress.stateOperators] == [
        True,
        True,
    ]
    assert windows.channel_window_counts(spark, store.root).count() == 30


def test_late_events_are_counted_within_tolerance_and_quarantined_beyond_it(
    store, deliver
):
    batch = {
        "casts": [cast("a")],
        "reactions": [make_reaction(1, "a"), make_reaction(2, "behind")],
    }
    deliver(StreamJobs.cast_engagement, **batch)
    initial_files = set(store.read(engagement.OPEN_CASTS).inputFiles())
    batch["casts"] += [
        cast("behind", NOON - 5 * MINUTE),
        cast("far behind", NOON - HOUR),
    ]
    deliver(StreamJobs.cast_engagement, **batch)
    counts_df = engagement.engagement_counts(store)
    assert collect_sorted(counts_df, "hash", "num_likes") == [("a", 1), ("behind", 1)]
    assert collect_sorted(store.read(engagement.OUT_OF_ORDER_EVENTS), "hash") == [
        ("far behind",)
    ]
    assert initial_files < set(store.read(engagement.OPEN_CASTS).inputFiles())


def test_join_buffers_only_unmatched_rows_and_deduplicates_matches(store, deliver):
    vectors = {cast_hash: (cast_hash, make_vector(2)) for cast_hash in "abc"}
    batches = [("ab", "ac", ["b", "c"]), ("ad", "ab", ["c", "d"])]
    for cast_hashes, embedding_hashes, expected_pending in batches:
        embeddings = [vectors[cast_hash] for cast_hash in embedding_hashes]
        deliver(
            StreamJobs.cast_categories,
            casts=[*map(cast, cast_hashes)],
            cast_embeddings=embeddings,
        )
        assert collect_sorted(store.read(categories.PENDING_JOIN_ROWS), "hash") == list(
            zip(expected_pending)
        )
    assert collect_sorted(categories.category_window_counts(store)) == [
        (NOON, 4, 2, 1.0)
    ]


def test_join_does_not_buffer_duplicates_of_matched_rows(store, deliver):
    casts = [cast("a"), cast("far")]
    embeddings = [("a", make_vector(1)), ("far", make_vector(0, 1))]
    deliver(StreamJobs.cast_categories, casts=casts, cast_embeddings=embeddings)
    deliver(StreamJobs.cast_categories, casts=casts[:1], cast_embeddings=embeddings[1:])
    assert collect_sorted(store.read(categories.PENDING_JOIN_ROWS)) == []
    assert collect_sorted(categories.category_window_counts(store)) == [
        (NOON, 4, 1, 1.0)
    ]


def test_running_counters_read_only_window_partitions_in_current_batch(store, deliver):
    casts = [cast(f"h{n}", NOON + n * HOUR, parent_url="u") for n in range(6)]
    deliver(StreamJobs.running_counters, casts=casts[1:])
    original_read, scanned_files = Store.read, []

    def read_spy(self, table, *tags):
        df = original_read(self, table, *tags)
        scanned_files.extend(df.inputFiles() if table == ingest.COUNTED_CASTS else [])
        return df

    with patch.object(Store, "read", read_spy):
        deliver(StreamJobs.running_counters, casts=casts[:2])
    assert [NOON_TAG in path for path in scanned_files] == [True]
    assert collect_sorted(store.read(SCHEDULED_ACTIONS), "count_casts") == [(6,)]
