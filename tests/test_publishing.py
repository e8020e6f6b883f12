"""Test feature publishing with schema evolution and malformed files. All files are synthetic."""

import gzip
from pathlib import Path

import pytest

from feedlake.cli import main
from feedlake.plans.publishing import publish_feature_files, worker_files
from feedlake.plans.tables import (
    FEATURE_FILE_REPORTS,
    PUBLISHED_FEATURES,
    REJECTED_FEATURE_ROWS,
)
from feedlake.sources.store import Store
from feedlake.streaming.inbox import Inbox
from feedlake.streaming.ingest import publish_features
from feedlake.streaming.replay import catch_up
from tests.building import collect_sorted

HEADER = "row_id,hash,fid,lang,category,topic\n"
VALID_ROW = "1,a,7.9,en,2.0,\n"
# Batch tag -> (file contents, expected rejection reason or None if accepted).
RUN_CASES = {
    "good": ([HEADER + VALID_ROW], None),
    "no records": ([HEADER], None),
    "cut off": ([f"{HEADER}{VALID_ROW}2"], "record"),
    "cut after a comma": ([f"{HEADER}{VALID_ROW}2,b,7,"], "record"),
    "cut inside quotes": ([f'{HEADER}{VALID_ROW}2,"b\nc'], "record"),
    "too long": ([f"{HEADER}2,b,7,en,2,3,4\n{VALID_ROW}"], "record"),
    "bad twice": ([f"{HEADER}1,a,seven,en,2,3\n2,b\n"], "record"),
    "one part cut": ([HEADER + VALID_ROW, f"{HEADER}2,b"], "record"),
    "renamed": ([HEADER.replace("fid", "author") + VALID_ROW + "2"], "header"),
    "an error page": (["<html>\0\udcff\n<body>"], "header"),
    "fraction": ([f"{HEADER}{VALID_ROW}2,b,7,en,2.5,3\n"], "value"),
    "no id": ([f"{HEADER}first,b,7,en,2,3\n"], "value"),
}


def write_run(root, tag, parts):
    (folder := Path(root, f"batch_tag={tag}")).mkdir(parents=True, exist_ok=True)
    for index, text in enumerate(parts):
        (folder / f"part [{index}].csv").write_bytes(
            text.encode(errors="surrogateescape")
        )


def get_refusals_by_batch(store):
    return dict(
        collect_sorted(store.read(FEATURE_FILE_REPORTS), "batch_tag", "refused")
    )


def test_malformed_file_fails_only_its_own_run(spark, store):
    files = worker_files(spark, store.root)
    runs = RUN_CASES | {"empty": ([""], "header")}
    for tag, (parts, _) in runs.items():
        write_run(files.root, tag, parts)
    for _ in range(2):
        publish_feature_files(store, files.paths())
        assert get_refusals_by_batch(store) == {
            tag: reason for tag, (_, reason) in runs.items()
        }
        assert collect_sorted(store.read(PUBLISHED_FEATURES)) == [
            (1, "good", "a", 7, "en", 2, None)
        ]
    ((path, raw_record),) = collect_sorted(
        store.read(REJECTED_FEATURE_ROWS).filter("batch_tag = 'one part cut'"),
        "path",
        "raw",
    )
    assert path.endswith("one part cut/part [1].csv") and raw_record == "2,b"
    details = dict(
        collect_sorted(store.read(FEATURE_FILE_REPORTS), "batch_tag", "detail")
    )
    assert details["renamed"].endswith("part [0].csv has no fid")


def test_truncated_or_unparseable_file_fails_only_its_own_run(spark, store):
    files = worker_files(spark, store.root)
    records = [f"{n},h{n},7,en,2,\n" for n in range(30_000)]
    compressed = gzip.compress("".join([HEADER, *records]).encode())
    for tag, end in {"whole": None, "cut late": -999, "cut early": 99}.items():
        write_run(files.root, tag, [])
        Path(files.folder(tag), "part.csv.gz").write_bytes(compressed[:end])
    write_run(files.root, "endless", [HEADER + VALID_ROW + "," * 30_000])
    publish_feature_files(store, files.paths())
    expected = {
        "whole": None,
        "cut late": "record",
        "cut early": "header",
        "endless": "record",
    }
    assert get_refusals_by_batch(store) == expected and store.read(
        PUBLISHED_FEATURES
    ).count() == len(records)


def test_stream_quarantines_malformed_files_and_resumes_after_restart(
    spark, store, tmp_path
):
    inbox = Inbox(spark, str(tmp_path / "inbox"))
    corrected = {
        "cut off": (["topic,category,fid,mood\n,,8,calm\n"], None),
        "good": RUN_CASES["good"],
    }
    for index, runs in enumerate([RUN_CASES, corrected]):
        for tag, (parts, _) in runs.items():
            write_run(f"{inbox.folder('feature_rows')}/{index}", tag, parts)
        store = Store(spark, store.root)
        catch_up(publish_features(inbox.stream("feature_rows"), store))
    assert get_refusals_by_batch(store) == {
        tag: reason for tag, (_, reason) in (RUN_CASES | corrected).items()
    }
    published_df = Store(spark, store.root).read(PUBLISHED_FEATURES)
    expected = [("cut off", 8, "calm"), ("good", 7, None)]
    assert collect_sorted(published_df, "batch_tag", "fid", "mood") == expected


@pytest.mark.parametrize("table", [None, "changing_features"])
def test_schema_evolution_preserves_all_published_columns_regardless_of_name(
    spark, store, table
):
    evolved_header = 'topic,"a, ""b"".`c`",is_bad,batch_tag,,Score,score,category,fid'
    runs = {
        "t1": HEADER + VALID_ROW,
        "t2": f'\ufeff{evolved_header}\r\n3,"x\ny",no,other,0,1,2,,8\r\n',
        "t3": "fid,category,topic,SCORE\n9,,,5",
        "t4": "fid,category,topic,unwanted\nnine,,,5",
    }
    for tag, text in runs.items():
        write_run(worker_files(spark, store.root).root, tag, [text])
    command = [
        "publish-features",
        "--store",
        store.root,
        *["--feature-table", table] * bool(table),
    ]
    assert main([*command, "--tags", "t1"]) == 0
    assert main([*command, "--tags", *runs]) == 1
    published_df = (
        spark.table(table)
        if table
        else Store(spark, store.root).read(PUBLISHED_FEATURES)
    )
    rows = published_df.orderBy("batch_tag").drop("batch_tag").collect()
    extra_columns = {
        'a, "b".`c`': "x\ny",
        "is_bad": "no",
        "batch_tag_3": "other",
        "_4": "0",
    }
    assert [
        {name: v for name, v in row.asDict().items() if v is not None} for row in rows
    ] == [
        {"row_id": 1, "hash": "a", "fid": 7, "lang": "en", "category": 2},
        {"fid": 8, "topic": 3, "Score": "1", "score_6": "2", **extra_columns},
        {"fid": 9, "Score": "5"},
    ]
    assert "unwanted" not in published_df.columns
