"""Test that the embedding index prunes unrelated files without missing a run's embeddings."""

import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from feedlake.cli import main
from feedlake.operators.runs import Run
from feedlake.plans import embedding_index
from feedlake.plans.casts_job import CastsJob
from feedlake.plans.embedding_index import lookup_embeddings, index_embeddings
from feedlake.plans.tables import EMBEDDING_FILES
from feedlake.sources.store import Store
from feedlake.sources.warehouse import Warehouse
from tests.building import (
    HOUR,
    NOON,
    cast,
    make_df,
    make_model_vector,
    collect_sorted,
    make_vector,
)
from tests.measuring import unreadable

DAY = 24 * HOUR


@pytest.fixture
def warehouse(warehouse_of):
    """Return a warehouse whose casts and embeddings tables are appendable directories."""
    test_warehouse = warehouse_of(
        model_vectors=[make_model_vector("category", 7, make_vector(1))]
    )
    for name in ("casts", "cast_embeddings"):
        Path(test_warehouse.root, f"{name}.parquet").unlink()
        Path(test_warehouse.root, f"{name}.parquet").mkdir()
    return test_warehouse


def deliver(warehouse, name, hashes, hour):
    """Write an embeddings file with its modification time set to `hour` hours after the epoch."""
    path = Path(warehouse.root, "cast_embeddings.parquet", f"{name}.parquet")
    vectors = pa.array([make_vector(1)] * len(hashes), pa.list_(pa.float32()))
    pq.write_table(
        pa.table({"hash": pa.array(hashes, pa.string()), "embedding": vectors}), path
    )
    os.utime(path, (0, 3_600 * hour))
    return path


def append_casts(warehouse, casts):
    warehouse.append_by_day("casts", make_df(warehouse.spark, "casts", casts))


def lookup_embedding_hashes(store, warehouse, *casts):
    embeddings = lookup_embeddings(
        store, warehouse, make_df(store.spark, "casts", list(casts))
    )
    return [row.hash for row in embeddings.orderBy("hash").collect()]


def test_run_categorises_all_casts_without_scanning_other_days(spark, store, warehouse):
    hashes = [[f"d{day}-{n}" for n in range(50)] for day in range(6)]
    append_casts(
        warehouse,
        [
            cast(cast_hash, NOON + day * DAY)
            for day in range(6)
            for cast_hash in hashes[day]
        ],
    )
    files = [deliver(warehouse, f"day{day}", hashes[day], 24 * day) for day in range(6)]
    path_args = ["--warehouse", warehouse.root, "--store", store.root]
    options = [
        "--logical-date",
        NOON.isoformat(),
        "--min-rows",
        "1",
        "--embedding-index",
    ]
    assert main(["window-run", *path_args, *options]) == 0

    job = CastsJob(
        warehouse, Store(spark, store.root), min_rows=1, embedding_index=True
    )
    with unreadable(files[:2] + files[3:5]):
        job.publish(job.land([Run.at(NOON + 2 * DAY)]))
    categorised = collect_sorted(job.features().read(), "hash", "category")
    assert categorised == sorted((cast_hash, 7) for cast_hash in hashes[0] + hashes[2])
    assert job.store.read(EMBEDDING_FILES).count() == 5


def test_lookup_finds_early_late_duplicate_and_unindexed_embeddings(store, warehouse):
    old = cast("old", NOON - 90 * DAY)
    on_time = cast("usual")
    early = cast("early", NOON + 3 * HOUR)
    append_casts(warehouse, [old, on_time, on_time])
    deliver(warehouse, "before-its-cast", ["early"], hour=1)
    deliver(warehouse, "on-time", ["usual"], hour=2)
    deliver(warehouse, "empty", [], hour=2)
    deliver(warehouse, "long-after-its-cast", ["old"], hour=3)
    index_embeddings(store, warehouse, [Run.at(NOON)])
    deliver(warehouse, "again", ["usual"], hour=4)
    deliver(warehouse, "newest", ["unlisted"], hour=5)
    for _ in range(2):
        index_embeddings(store, warehouse, [Run.at(NOON)])
    assert store.version == 2
    assert lookup_embedding_hashes(store, warehouse, early) == ["early", "unlisted"]
    assert lookup_embedding_hashes(store, warehouse, old) == ["old", "unlisted"]
    assert lookup_embedding_hashes(store, warehouse, on_time) == [
        "unlisted",
        "usual",
        "usual",
    ]
    assert lookup_embedding_hashes(store, warehouse) == ["unlisted"]


def test_lookup_handles_overwritten_files_and_moved_warehouse(
    spark, store, warehouse, monkeypatch
):
    append_casts(
        warehouse,
        [first_cast := cast("one"), second_cast := cast("other", NOON + HOUR)],
    )
    for hour, cast_hash in enumerate(["one", "stray", "unlisted"]):
        deliver(warehouse, cast_hash, [cast_hash], hour)
    index_embeddings(store, warehouse, [Run.at(NOON)])
    moved_warehouse = Warehouse(
        spark, str(Path(warehouse.root).rename(f"{warehouse.root}-moved"))
    )
    assert lookup_embedding_hashes(store, moved_warehouse, first_cast) == [
        "one",
        "unlisted",
    ]
    deliver(moved_warehouse, "stray", ["other"], hour=9)
    assert lookup_embedding_hashes(store, moved_warehouse, second_cast) == [
        "other",
        "unlisted",
    ]
    monkeypatch.setattr(embedding_index, "_MAX_NAMED_FILES", 0)
    assert lookup_embedding_hashes(store, moved_warehouse, first_cast) == [
        "one",
        "other",
        "unlisted",
    ]


def test_indexing_without_embeddings_leaves_store_unchanged(store, warehouse):
    index_embeddings(store, warehouse, [Run.at(NOON)])
    assert (
        store.version == 0
        and lookup_embedding_hashes(store, warehouse, cast("one")) == []
    )
