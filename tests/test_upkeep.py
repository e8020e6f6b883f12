"""Tests for casts table compaction and user data erasure."""

import random
from datetime import date
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from feedlake.cli import main
from feedlake.operators.runs import Run
from feedlake.plans import erasure
from feedlake.plans.bot_job import run_bot_job
from feedlake.plans.casts_job import CastsJob
from feedlake.plans.compaction import append_hourly_loads, compact_days, usage_by_day
from feedlake.plans.erasure import erase_users
from feedlake.plans.features import label_files
from feedlake.plans.landing import cast_files
from feedlake.plans.tables import (
    AUTHOR_TOTALS,
    DAILY_CASTS,
    PROFILE_CHOICES,
    TRENDING_CASTS,
)
from feedlake.queries.casts import casts_table_compaction
from feedlake.sources import own_folders
from feedlake.sources.store import Store, Table
from feedlake.sources.warehouse import SCHEMAS
from tests.building import (
    HOUR,
    NOON,
    cast,
    make_feature_row,
    make_df,
    make_reaction,
    collect_sorted,
)
from tests.comparing import fetch_sql_rows

DAY, CUTOFF = 24 * HOUR, date(2025, 2, 2)
ERASED_FID = 20
# Maps each table to its expected (retained rows, deleted rows) after erasing ERASED_FID.
ERASURE_CASES = {
    "casts": (
        [
            cast("other", NOON - DAY),
            *[cast("reply", parent_hash="theirs", text="<nil>")] * 2,
        ],
        [*[cast("theirs", fid=ERASED_FID)] * 2, cast("<nil>", fid=ERASED_FID)],
    ),
    "reactions": (
        [
            make_reaction(1, "other"),
            make_reaction(2, None),
            make_reaction(3, "<nil>"),
            make_reaction(4, "THEIRS"),
        ],
        [
            make_reaction(5, "other", fid=ERASED_FID),
            make_reaction(6, "theirs"),
            make_reaction(7, "trended"),
        ],
    ),
    "feature_rows": (
        [
            make_feature_row(1, "other", fid="20 "),
            make_feature_row(2, "reply", fid=None),
        ],
        [make_feature_row(3, "deleted", fid="20.7"), make_feature_row(4, "theirs")],
    ),
    "cast_embeddings": ([("other", [1.0]), ("<nil>", None)], [("deleted", [2.0])]),
    "trending_casts": (
        [(None, NOON, 1), ("other",)],
        [("trended", NOON, ERASED_FID), (None, NOON, ERASED_FID)],
    ),
    "profiles": ([(1, "ann", 5, NOON)], [(ERASED_FID, "bob", 5, NOON)]),
}


def list_parquet_files(directory):
    return set(Path(directory).rglob("*.parquet"))


def get_table_input_files(store, table, *tags):
    return {
        Path(path.removeprefix("file://"))
        for path in store.read(table, *tags).inputFiles()
    }


@pytest.fixture
def loaded(spark, store):
    """Load three days of casts, including duplicates, in six hourly loads per day."""
    rng, rows = random.Random(0), []
    for n in range(1_800):
        ts = NOON + (n % 3 - 1) * DAY
        text = rng.randbytes(50).hex()
        rows.append(
            cast(f"h{n}", ts, text=text, received_at=ts + rng.randrange(6) * HOUR)
        )
    append_hourly_loads(store, casts_df := make_df(spark, "casts", rows + rows[:50]))
    append_hourly_loads(store, casts_df)
    return casts_df


def test_compaction_preserves_rows_and_rewrites_only_eligible_partitions(
    spark, store, loaded
):
    assert [usage.num_files for usage in usage_by_day(store).values()] == [6, 6, 6]
    open_day_files = get_table_input_files(store, DAILY_CASTS, ["2025-02-02"])
    assert compact_days(store, CUTOFF) == []
    assert {day: usage.num_files for day, usage in usage_by_day(store).items()} == {
        "2025-01-31": 1,
        "2025-02-01": 1,
        "2025-02-02": 6,
    }
    assert (
        open_day_files
        < get_table_input_files(store, DAILY_CASTS)
        == list_parquet_files(store.root)
    )

    unchanged_day_files = get_table_input_files(store, DAILY_CASTS, ["2025-01-31"])
    append_hourly_loads(
        store,
        late_df := make_df(spark, "casts", [cast("late", received_at=NOON + 9 * DAY)]),
    )
    for _ in range(2):
        compact_days(store, CUTOFF)
    assert store.version == 4 and len(list_parquet_files(store.root)) == 8
    assert unchanged_day_files | open_day_files < get_table_input_files(
        store, DAILY_CASTS
    )
    assert collect_sorted(store.read(DAILY_CASTS)) == collect_sorted(
        loaded.union(late_df)
    )


def test_interrupted_compaction_keeps_old_files_and_retry_meets_target_size(
    spark, store, loaded
):
    original_files = get_table_input_files(store, DAILY_CASTS)
    with patch.object(Store, "_commit", side_effect=InterruptedError):
        with pytest.raises(InterruptedError):
            compact_days(store, CUTOFF)
    store = Store(spark, store.root)
    assert get_table_input_files(store, DAILY_CASTS) == original_files
    compact_days(store, date.max, target_bytes=20_000)
    for num_files, num_bytes in usage_by_day(store).values():
        assert 1 < num_bytes / 40_000 <= num_files <= 1 + num_bytes / 10_000
    assert get_table_input_files(store, DAILY_CASTS) == list_parquet_files(store.root)
    assert collect_sorted(store.read(DAILY_CASTS)) == collect_sorted(loaded)


def test_compaction_query_stats_match_source_data(spark, awkward_folder, warehouse_of):
    daily_stats = collect_sorted(casts_table_compaction(spark, awkward_folder))
    reference_sql = """SELECT ts::DATE AS day, day < '2025-02-02', count(*), count(DISTINCT hash),
                        count(DISTINCT date_trunc('hour', received_at)), ifnull(sum(len(text)), 0)
                 FROM casts GROUP BY ALL ORDER BY day"""
    assert [row[:6] for row in daily_stats] == fetch_sql_rows(
        reference_sql, awkward_folder
    )
    for _, compacted, _, _, num_loads, _, files_before, files_after, _ in daily_stats:
        assert files_before >= num_loads and files_after == (
            1 if compacted else files_before
        )
    assert collect_sorted(casts_table_compaction(spark, warehouse_of().root)) == []


@pytest.fixture
def holdings(spark, store):
    tables = {name: Table(name, SCHEMAS[name]) for name in ERASURE_CASES}
    tables["trending_casts"] = TRENDING_CASTS
    for name, (retained_rows, deleted_rows) in ERASURE_CASES.items():
        df = make_df(spark, name, retained_rows + deleted_rows)
        if name == "casts":
            append_hourly_loads(store, df)
        else:
            tagged_df = (
                df.selectExpr("*", "'t' AS batch_tag")
                if name == "trending_casts"
                else df
            )
            store.replace(tables[name], tagged_df)
    store.replace(tables["profiles"], store.read(tables["profiles"]))
    return tables


def assert_erased(spark, store, tables):
    for name, (retained_rows, _) in ERASURE_CASES.items():
        expected_df = make_df(spark, name, retained_rows)
        assert collect_sorted(
            store.read(tables[name]), *expected_df.columns
        ) == collect_sorted(expected_df)
    referenced_files = (
        get_table_input_files(store, table) for table in tables.values()
    )
    assert list_parquet_files(store.root) == set().union(*referenced_files)


def test_erasure_purges_user_data_and_preserves_other_rows(spark, store, holdings):
    users_df = make_df(
        spark, "fid bigint", [(ERASED_FID,), (ERASED_FID,), (None,), (999,)]
    )
    unaffected_files = get_table_input_files(store, DAILY_CASTS, ["2025-01-31"])
    result = erase_users(store, users_df)
    assert result.deleted == {
        name: len(deleted_rows) for name, (_, deleted_rows) in ERASURE_CASES.items()
    }
    assert result.leftovers == [] and unaffected_files < (
        files := list_parquet_files(store.root)
    )
    assert store.tags(DAILY_CASTS) == ["2025-01-31", "2025-02-01"]
    assert collect_sorted(store.read(TRENDING_CASTS), "batch_tag") == [("t",)] * 2
    assert set(erase_users(store, users_df).deleted.values()) == {0}
    assert list_parquet_files(store.root) == files
    assert_erased(spark, store, holdings)


@pytest.mark.usefixtures("without_broadcasts")
def test_erasure_interrupted_between_tables_resumes_on_next_run(spark, store, holdings):
    original_erase_from = erasure._erase_from

    def erase_casts_or_fail(store, erasure_spec, table):
        if erasure_spec.table != "casts":
            raise InterruptedError
        return original_erase_from(store, erasure_spec, table)

    with patch.object(erasure, "_erase_from", erase_casts_or_fail), pytest.raises(
        InterruptedError
    ):
        erase_users(store, make_df(spark, "fid bigint", [(ERASED_FID,)]))
    erase_users(store := Store(spark, store.root), make_df(spark, "fid bigint", []))
    assert_erased(spark, store, holdings)


def test_erasure_cascades_to_derived_tables_without_breaking_later_runs(
    spark, store, warehouse_of
):
    casts = [
        cast(f"h{n}", NOON + n // 4 * HOUR, [ERASED_FID, ERASED_FID, 1, 2][n % 4])
        for n in range(16)
    ]
    reactions = [
        make_reaction(1, "h2", fid=ERASED_FID),
        make_reaction(2, "h0"),
        make_reaction(3, "h2"),
    ]
    reactions.append(make_reaction(4, "h2", NOON + DAY))
    casts.append(cast("next day", NOON + DAY, 3))
    warehouse = warehouse_of(
        casts=casts, reactions=reactions, profiles=[(ERASED_FID + 1,), (3,)]
    )
    runs = [Run.at(NOON + hour * HOUR) for hour in range(3)]
    for run in runs[:2]:
        run_bot_job(warehouse, store, [run.tag], profiles_per_run=1)
    job = CastsJob(
        warehouse, store, 1, label_rules={"any": lit(True)}, event_index=True
    )
    job.process([runs[0], Run.at(NOON + DAY)])

    result = erase_users(
        store, make_df(spark, "fid bigint", [(ERASED_FID,), (ERASED_FID + 1,)])
    )
    batch_outputs = (
        cast_files(spark, store.root),
        job.features(),
        label_files(spark, store.root),
    )
    assert result.leftovers == [files.folder(runs[0].tag) for files in batch_outputs]
    assert compact_days(store, CUTOFF) == []
    assert result.deleted == {
        "trending_casts": 0,
        "profiles": 2,
        "profiles_last_seen": 1,
        "profile_choices": 1,
        "author_totals": 2,
        "landed_casts": 4,
        "engagement_events": 2,
    }
    unreported_files = (
        path
        for path in list_parquet_files(store.root)
        if str(path.parent) not in result.leftovers
    )
    remaining_data = (
        pq.ParquetFile(path).read().to_pydict() for path in unreported_files
    )
    assert {fid for columns in remaining_data for fid in columns.get("fid", [])} == {
        1,
        2,
        3,
    }
    assert len(store.folders(AUTHOR_TOTALS)) == 2

    filtered_warehouse = warehouse_of(
        casts=[row for row in casts if row["fid"] != ERASED_FID], profiles=[(3,)]
    )
    run_bot_job(filtered_warehouse, store, [runs[2].tag], profiles_per_run=1)
    assert collect_sorted(store.read(PROFILE_CHOICES), "fid", "num_casts") == [
        (1, 2),
        (2, 3),
    ]


def test_cli_reports_stale_directories_owned_by_another_process(
    spark, store, warehouse_of, monkeypatch, capsys
):
    warehouse = warehouse_of(
        casts=sum(ERASURE_CASES["casts"], []), profiles=[(ERASED_FID,)]
    )
    assert (
        main(["load-casts", "--warehouse", warehouse.root, "--store", store.root]) == 0
    )
    (load_dir,) = Path(store.root, "casts").iterdir()
    files = list_parquet_files(load_dir)
    # Clear directory ownership to simulate running the remaining commands in another process.
    monkeypatch.setattr(own_folders, "_made", set())
    assert main(["compact", "--store", store.root, "--before", "2025-02-02"]) == 0
    users_path = f"{warehouse.root}/profiles.parquet"
    assert main(["erase", "--store", store.root, "--users", users_path]) == 1
    assert (
        capsys.readouterr().out.split() == [str(load_dir)] * 2
        and list_parquet_files(load_dir) == files
    )
    assert (
        collect_sorted(Store(spark, store.root).read(DAILY_CASTS), "fid") == [(1,)] * 3
    )
