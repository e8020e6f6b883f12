"""Test that incremental runs match a full recompute, limiting I/O and shuffles to their window."""

import os
import random
from collections import Counter
from dataclasses import replace
from datetime import timedelta
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql.functions import col, expr, lit

from feedlake.operators.engagement import all_events, count_by_kind
from feedlake.operators.merge import carry_changes
from feedlake.operators.profiling import choose_per_run, select_most_active
from feedlake.operators.runs import Run, covered_hours
from feedlake.plans import progress, tables, trending
from feedlake.plans.author_totals import (
    update_author_totals,
    get_totals_and_uncounted_casts,
)
from feedlake.plans.bot_job import run_bot_job
from feedlake.plans.casts_job import CastsJob
from feedlake.plans.event_index import lookup_events, index_events
from feedlake.sources import tiers
from feedlake.sources.buckets import BucketedTable
from feedlake.sources.store import Store, Table
from feedlake.sources.warehouse import Warehouse
from tests.building import (
    HOUR,
    MINUTE,
    NOON,
    cast,
    make_df,
    make_reaction,
    record,
    make_response,
    collect_sorted,
)
from tests.measuring import count_scanned_rows, count_shuffled_rows, unreadable

DAY = timedelta(days=1)


def test_hourly_totals_match_full_recount_with_late_and_duplicate_casts(
    store, warehouse_of
):
    rng, casts = random.Random(1), []
    for n in range(2_000):
        ts = NOON + rng.randrange(-200, 200) * MINUTE
        received_at = ts + rng.choice([-70, 0, 0, 1, 130]) * MINUTE
        casts.append(cast(f"h{n}", ts, rng.randrange(40), received_at=received_at))
    expected, selected_fids = [], set()
    # The last run is a backfill: it executes after the run for a later hour.
    for run_index, hour in enumerate((0, 1, 3, 2)):
        run, processing_time = (
            Run.at(NOON + hour * HOUR),
            NOON + run_index * HOUR + 30 * MINUTE,
        )
        received_casts = [
            row
            for row in casts
            if row["received_at"] < processing_time - row["fid"] % 10 * MINUTE
        ]
        counts = Counter(
            row["fid"] for row in received_casts if row["ts"] < run.hour + 30 * MINUTE
        )
        top_fids = sorted(
            counts.keys() - selected_fids, key=lambda fid: (-counts[fid], fid)
        )[:3]
        expected += [
            (run.tag, rank, fid, counts[fid]) for rank, fid in enumerate(top_fids, 1)
        ]
        selected_fids.update(top_fids)
        run_bot_job(
            warehouse_of(casts=received_casts + received_casts[run_index::3]),
            store,
            [run.tag],
            3,
        )
    assert collect_sorted(store.read(tables.PROFILE_CHOICES)) == sorted(expected)


def test_hourly_selection_shuffles_only_new_casts(spark, store, warehouse_of):
    history = [
        cast(f"h{n}", NOON - DAY + n % 1_400 * MINUTE, n % 9_000) for n in range(20_000)
    ]
    history.append(cast("latest", NOON - MINUTE))
    with store.transaction() as txn:
        update_author_totals(txn, make_df(spark, "casts", history))
    late_casts = [
        cast(f"late{n}", NOON - 9 * DAY, 8_999, received_at=NOON) for n in range(5)
    ]
    casts_df, empty_profiles_df = warehouse_of(casts=history + late_casts).tables(
        "casts", "profiles"
    )
    totals, uncounted_df = get_totals_and_uncounted_casts(store, casts_df)
    incremental_df = choose_per_run(
        uncounted_df, empty_profiles_df, [Run.at(NOON)], earlier=totals
    )
    recomputed_df = choose_per_run(casts_df, empty_profiles_df, [Run.at(NOON)])
    assert collect_sorted(incremental_df) == collect_sorted(
        recomputed_df
    ) and collect_sorted(incremental_df)[0][2:] == (8_999, 7)
    assert (
        count_shuffled_rows(incremental_df) < 100
        and count_shuffled_rows(recomputed_df) > 20_000
    )


def test_run_writes_only_changed_author_totals_and_ranking_ignores_stale_totals(
    spark, store, monkeypatch
):
    monkeypatch.setattr(tiers, "_MAX_FOLDERS", 4)
    rows = [cast(f"h{n}", NOON - DAY, n % 3_000) for n in range(3_002)]
    empty_profiles_df = make_df(spark, "profiles", [])
    row_counts = []
    oldest_folders = set()
    for hour in range(5):
        now = NOON + hour * HOUR
        rows += [cast(f"busy{hour}-{n}", now - 30 * MINUTE, 77) for n in range(9)]
        casts_df = make_df(spark, "casts", [*rows, cast("unsettled", now, 5_000)])
        with store.transaction() as txn:
            update_author_totals(txn, casts_df)
        row_counts.append(store.read(tables.AUTHOR_TOTALS).count())
        oldest_folders.add(store.folders(tables.AUTHOR_TOTALS)[0])
        if hour >= 3:
            totals, uncounted_df = get_totals_and_uncounted_casts(store, casts_df)
            top_authors = collect_sorted(
                select_most_active(uncounted_df, empty_profiles_df, 3, totals),
                "rank",
                "fid",
                "num_casts",
            )
            assert top_authors == [(1, 77, 10 + 9 * hour), (2, 0, 2), (3, 1, 2)]
    assert (
        row_counts == [3_000, 3_001, 3_002, 3_003, 3_001] and len(oldest_folders) == 1
    )


def test_source_sync_shuffles_only_changed_slices(spark, store):
    table = Table("followed", "id bigint, one bigint, other bigint")
    source_df = spark.range(20_000).selectExpr(
        "id", "id AS one", "bigint(NULL) AS other"
    )
    progress.sync_source_changes(store, table, source_df, "id")
    store.replace(
        table, target_df := source_df.filter("id != 9").withColumn("one", lit(-1))
    )
    # In the first row, the only change is that a value moves to a different column.
    updates_df = make_df(spark, table.schema, [(1, None, 1), (2, 2, 5), (20_000, 0, 0)])
    updated_source_df = source_df.filter("id NOT IN (1, 2, 3)").union(updates_df)
    with patch.object(
        progress, "carry_changes", wraps=carry_changes
    ) as carry_changes_spy:
        for _ in range(2):
            progress.sync_source_changes(store, table, updated_source_df, "id")
    (call,) = carry_changes_spy.call_args_list
    assert count_shuffled_rows(carry_changes(*call.args)) < 200
    changed_rows = [(1, None, 1), (2, -1, 5), (20_000, 0, 0)]
    assert collect_sorted(store.read(table)) == sorted(
        collect_sorted(target_df.filter("id = 0 OR id > 3")) + changed_rows
    )


@pytest.mark.parametrize("table", [tables.TRENDING_CASTS, tables.PROFILES])
def test_upsert_rewrites_only_affected_buckets(spark, store, monkeypatch, table):
    buckets_attr, refresh = {
        tables.TRENDING_CASTS: ("TRENDING_BUCKETS", trending.refresh_trending_counts),
        tables.PROFILES: ("PROFILE_BUCKETS", trending.refresh_profiles),
    }[table]
    monkeypatch.setattr(
        trending,
        buckets_attr,
        replace(getattr(trending, buckets_attr), bucket_bytes=20_000),
    )
    columns = "string(id) AS hash", "id AS fid", "md5(string(id)) AS username"
    seed_df = spark.range(6_000).selectExpr(
        *columns, "timestamp_ntz '2020-01-01' AS updated_at"
    )
    store.seed(table, seed_df)

    def upsert(*fids):
        response = make_response(1, [record(str(fid), fid=fid) for fid in fids])
        return refresh(store, make_df(spark, "feed_responses", [response]))

    upsert(1, -1)
    files_before = set(store.read(table).inputFiles())
    changes = dict(collect_sorted(upsert(2, -2), "fid", "change"))
    assert (
        len(files_before) >= 8
        and len(files_before - set(store.read(table).inputFiles())) <= 2
    )
    assert changes == dict.fromkeys(range(-2, 6_000), "kept") | {
        2: "updated",
        -2: "inserted",
    }
    assert store.read(table).count() == len(changes)


def test_trending_ingest_reads_only_matching_buckets(spark, store, monkeypatch, caplog):
    buckets = BucketedTable(tables.TRENDING_CASTS, "hash", bucket_bytes=4_000)
    monkeypatch.setattr(trending, "TRENDING_BUCKETS", buckets)
    trending.seed_trending(
        store, spark.range(12_000).selectExpr("md5(string(id)) AS hash")
    )
    stored_df = store.read(tables.TRENDING_CASTS)
    hashes = [row.hash for row in stored_df.orderBy("hash").take(20)] + [*"abcdefghij"]
    required_files = buckets.holding(
        store, make_df(spark, "hash string", list(zip(hashes)))
    ).inputFiles()
    assert len(required_files) <= 30 and len(stored_df.inputFiles()) == 128
    responses_df = make_df(
        spark, "feed_responses", [make_response(1, list(map(record, hashes)))]
    )
    with unreadable({*stored_df.inputFiles()} - {*required_files}), caplog.at_level(
        "INFO", "feedlake"
    ):
        trending.ingest_trending(store, responses_df)
    inserted_df = store.read(tables.TRENDING_CASTS).filter("batch_tag IS NOT NULL")
    assert collect_sorted(inserted_df, "hash") == list(zip("abcdefghij"))
    assert "native sent 30 records: 30 well-formed, 30 left" in caplog.text


def test_buckets_split_and_compact_without_data_loss(spark, store):
    table = Table("growing", "key bigint, padding string")
    buckets = BucketedTable(table, "key", bucket_bytes=12_000)
    df = spark.range(1_010).selectExpr(
        "nullif(id, 3) AS key", "sha(string(id)) AS padding", "id"
    )
    for start, end in [*zip(range(10), range(1, 11)), (10, 400), (400, 1_010)]:
        with store.transaction() as txn:
            buckets.append(txn, df.filter(f"id >= {start} AND id < {end}").coalesce(1))
        assert len(store.folders(table)) <= 8 * len(store.tags(table))
    keys_df = spark.range(2).selectExpr("id * 700 AS key")
    pruned_df = buckets.holding(store, keys_df)
    assert pruned_df.join(keys_df, "key").count() == 2 and pruned_df.count() < 600
    with store.transaction() as txn:
        buckets.remove(txn, keys_df)
    assert collect_sorted(store.read(table)) == collect_sorted(
        df.filter("id % 700 != 0").drop("id")
    )


def test_runs_a_year_apart_read_only_their_date_partitions(spark, store, tmp_path):
    day_offsets = [0, 1, 100, 364, 365, 366]
    casts_df = make_df(
        spark,
        "casts",
        [cast(f"d{n}", NOON + n * DAY, text="<nil>") for n in day_offsets],
    )
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    warehouse.append_by_day("casts", casts_df)
    assert collect_sorted(warehouse.raw("casts")) == collect_sorted(casts_df)
    runs = [Run.at(NOON), Run.at(NOON + 50 * DAY), Run.at(NOON + 365 * DAY)]
    assert len(warehouse.days_of("casts", covered_hours(runs)).inputFiles()) == 2
    files = Path(warehouse.root).glob("*/*/*.parquet")
    with unreadable(path for path in files if not path.parent.name.endswith("-02-01")):
        assert CastsJob(warehouse, store, min_rows=1).land(runs[1:2]) == []
        assert CastsJob(warehouse, store, min_rows=1).land(runs) == runs[::2]
    landed_rows = collect_sorted(store.read(tables.LANDED_CASTS), "hash", "text")
    assert landed_rows == [("d0", None), ("d365", None)]


def test_event_index_matches_full_scan_counts_and_prunes_row_groups(
    spark, store, tmp_path
):
    warehouse, targets_df = Warehouse(spark, str(tmp_path)), spark.range(12)
    ts = expr(f"timestamp_ntz '{NOON}' - make_dt_interval(0, 0, 0, id * 3)")
    reactions_df = spark.range(200_000).select(
        col("id").alias("reaction_id"),
        expr("md5(string(id % 20011)) AS target_hash"),
        *(lit("like").alias("kind"), col("id").alias("fid")),
        *(ts.alias("ts"), ts.alias("received_at")),
    )
    warehouse.append_by_day("reactions", reactions_df)
    for path in tmp_path.rglob("*.parquet"):
        os.utime(path, (0, 0))
    warehouse.append_by_day(
        "reactions", make_df(spark, "reactions", [make_reaction(-1, "x", NOON + DAY)])
    )
    inputs = make_df(spark, "casts", []), warehouse.table("reactions")
    targets_df = targets_df.selectExpr("md5(string(id)) AS hash")
    index_events(store, *inputs, row_group_bytes=16 * 1024)
    lookup_df = lookup_events(store, *inputs, targets_df)
    full_scan_df = all_events(*inputs)
    counts = [
        collect_sorted(count_by_kind(df.join(targets_df, "hash")))
        for df in (lookup_df, full_scan_df)
    ]
    assert counts[0] == counts[1] and len(counts[0]) == 12
    assert count_scanned_rows(lookup_df) < 10_000


def test_event_lookup_includes_late_early_and_unindexed_events(
    spark, store, monkeypatch
):
    monkeypatch.setattr(tiers, "_MAX_FOLDERS", 3)
    targets_df = make_df(spark, "hash string", [("a",)])
    casts = []
    reactions = []
    for hour in range(1, 7):
        now = NOON + hour * HOUR
        reactions += [
            make_reaction(hour, "a", NOON - 400 * DAY, received_at=now),
            *reactions[:1],
        ]
        casts.append(
            cast(f"reply{hour}", now + 90 * MINUTE, parent_hash="a", received_at=now)
        )
        inputs = make_df(spark, "casts", casts), make_df(spark, "reactions", reactions)
        if hour < 6:
            index_events(store, *inputs)
    lookup_df = lookup_events(Store(spark, store.root), *inputs, targets_df)
    assert collect_sorted(count_by_kind(lookup_df)) == [("a", 6, 6, 0)]
    assert len(store.folders(tables.ENGAGEMENT_EVENTS)) < 3
