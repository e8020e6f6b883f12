"""Tests for feed parsing and the feed ingestion jobs. Malformed response bodies are synthetic."""

import json
import random
from collections import Counter
from datetime import datetime
from unittest.mock import patch

import pytest

from feedlake.cli import main
from feedlake.operators.feed_parsing import classify_bodies, parse_responses
from feedlake.plans import tables, trending
from feedlake.plans.bot_job import bot_job_report, run_bot_job
from feedlake.sources.store import Store, Transaction
from tests.building import (
    HOUR,
    MINUTE,
    NOON,
    NOON_TAG,
    cast,
    make_df,
    record,
    make_response,
    collect_sorted,
)

ABSENT = object()
DROPPED = "dropped"
NEXT_TAG = "2025-02-01-13"

# (JSON path, output column, expected if the key is missing, expected if its value is null)
KEY_RULES = [
    *(
        (key, key, DROPPED, None)
        for key in ("hash", "text", "parent_hash", "parent_url")
    ),
    ("root_parent_url", "root_parent_url", DROPPED, None),
    ("timestamp", "ts", DROPPED, None),
    ("author", "fid", DROPPED, DROPPED),
    *((f"author.{key}", key, DROPPED, None) for key in ("fid", "username")),
    *(
        (f"author.{key}", key, DROPPED, None)
        for key in ("follower_count", "following_count")
    ),
    ("author.profile", "profile_country", None, DROPPED),
    ("author.profile.location", "profile_country", None, DROPPED),
    ("author.profile.location.address", "profile_country", None, None),
    ("author.profile.location.address.country_code", "profile_country", DROPPED, None),
    ("embeds", "embed_hash", None, DROPPED),
    ("embeds.0", "embed_hash", None, DROPPED),
    ("embeds.0.url", "embed_hash", "quoted", None),
    ("embeds.0.cast", "embed_hash", None, DROPPED),
    ("embeds.0.cast.author", "embed_fid", DROPPED, DROPPED),
    *(
        (f"embeds.0.cast.{key}", f"embed_{key}", DROPPED, None)
        for key in ("hash", "text")
    ),
    ("embeds.0.cast.author.fid", "embed_fid", DROPPED, None),
    ("embeds.0.cast.author.username", "embed_username", DROPPED, None),
    ("reactions", "likes_count", 0, DROPPED),
    *(
        (f"reactions.{key}", key, DROPPED, None)
        for key in ("likes_count", "recasts_count")
    ),
    ("replies", "replies_count", 0, DROPPED),
    ("replies.count", "replies_count", DROPPED, None),
]


def make_record_with(path, value):
    """Build a record with all optional fields, then set the dotted path (or delete it if ABSENT)."""
    quoted_cast = {
        "hash": "quoted",
        "text": "hi",
        "author": {"fid": 8, "username": "bo"},
    }
    full_record = parent = record(embeds=[{"cast": quoted_cast}])
    full_record["author"]["profile"] = {"location": {"address": {"country_code": "de"}}}
    *parent_keys, leaf_key = (
        int(key) if key.isdigit() else key for key in path.split(".")
    )
    for key in parent_keys:
        parent = parent[key]
    parent[leaf_key] = value
    if value is ABSENT:
        del parent[leaf_key]
    return full_record


def parse_cases(spark, cases):
    """Parse one record per (path, value, column) case and return each column value or DROPPED."""
    response = make_response(
        1, [make_record_with(path, value) for path, value, _ in cases]
    )
    parsed = (
        parse_responses(make_df(spark, "feed_responses", [response]))
        .orderBy("pos")
        .collect()
    )
    assert len(parsed) == len(cases)
    return [
        DROPPED if row.defect else row[column]
        for row, (*_, column) in zip(parsed, cases)
    ]


def test_distinguishes_missing_keys_from_null_values(spark):
    if_absent = parse_cases(
        spark, [(path, ABSENT, column) for path, column, *_ in KEY_RULES]
    )
    if_null = parse_cases(
        spark, [(path, None, column) for path, column, *_ in KEY_RULES]
    )
    assert [
        (*rule[:2], *results) for rule, *results in zip(KEY_RULES, if_absent, if_null)
    ] == KEY_RULES


def test_drops_records_with_invalid_field_types(spark):
    invalid_timestamps = [
        "2025-02-30T00:00:00",
        "2025-02-01 00:00:00",
        "2025-02-01T24:00:00",
        "2025-02-01",
    ]
    invalid_values = {
        "author.fid": ["7", 7.0, True, 2**63, [7]],
        "text": [7, {}, False],
        "embeds": [{}, "x", [[]]],
        "replies": [3, []],
        "author.profile.location.address": ["de"],
        "timestamp": [
            *invalid_timestamps,
            "2025-02-01T00:00:00.1234567",
            "2025-02-01T00:00:00\n",
            0,
        ],
    }
    cases = [
        (path, value, "hash")
        for path, values in invalid_values.items()
        for value in values
    ]
    assert set(parse_cases(spark, cases)) == {DROPPED}


def test_unvalidated_content_does_not_drop_records(spark):
    cases = [
        ("embeds", [{"url": "u", "cast": None}, None], "embed_url"),
        ("unknown", [None], "hash"),
        ("timestamp", "2025-02-01T10:00:00.25+02:00", "ts"),
        ("author.fid", -(2**63), "fid"),
    ]
    assert parse_cases(spark, cases) == [
        "u",
        "a",
        datetime(2025, 2, 1, 10, 0, 0, 250_000),
        -(2**63),
    ]


def test_classifies_bodies_as_ok_empty_or_bad(spark):
    bodies = {
        "ok": ['{"casts": [1]}', '\n{\n"casts": [null]\n}\n'],
        "empty": [
            "null",
            "{}",
            "[]",
            '"casts"',
            '{"casts": []}',
            '{"message": "slow down"}',
        ],
        "bad": [
            None,
            "",
            "<html>",
            '{"casts": [{',
            '{"casts": null}',
            "{} x",
            "{},{}",
            "{}]",
        ],
    }
    expected = {body: status for status, texts in bodies.items() for body in texts}
    responses_df = make_df(
        spark, "feed_responses", [make_response(1, body=body) for body in expected]
    )
    assert (
        dict(collect_sorted(classify_bodies(responses_df), "body", "status"))
        == expected
    )


def test_accepts_duplicate_json_keys_and_rejects_trailing_text_in_default_session(
    spark,
):
    expected = {
        '{"casts":[{"a":1},{"x":1,"x":2}]}': "ok",
        '{"casts":[{"a":1}]},0] <html>': "bad",
        '{"casts":[{"a":1}]},0': "bad",
    }
    default_session = spark.newSession()
    assert default_session.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"
    responses_df = make_df(
        default_session,
        "feed_responses",
        [make_response(1, body=body) for body in expected],
    )
    assert (
        dict(collect_sorted(classify_bodies(responses_df), "body", "status"))
        == expected
    )


def test_overwriting_a_run_removes_stale_providers(spark, tmp_path):
    files = trending.get_response_files(spark, str(tmp_path))
    initial_rows = [
        make_response(1),
        make_response(2, [], "model"),
        make_response(3, [], "model", NEXT_TAG),
    ]
    for rows in (initial_rows, [make_response(4)]):
        files.replace(make_df(spark, "feed_responses", rows))
    assert collect_sorted(files.read(), "response_id", "provider") == [
        (3, "model"),
        (4, "native"),
    ]


@pytest.fixture
def responses(spark):
    malformed = make_record_with("text", ABSENT)
    rows = [
        make_response(9, [record("a", 1), record("stored", 1)], "native"),
        make_response(2, [record("a", 2), record("a", 3), record(None)], "graph"),
        make_response(1, [record("a", 4)], "graph"),
        make_response(3, [malformed], "model"),
        make_response(4, [record("a", 5), record("b", 6)], "native", NEXT_TAG),
        make_response(5, provider="model", tag=NEXT_TAG, body="<html>"),
    ]
    return make_df(spark, "feed_responses", rows)


@pytest.fixture
def seeded(spark, store):
    trending.seed_trending(
        store, make_df(spark, "trending_casts", [("stored",), (None,)])
    )
    return store


def assert_ingested(store):
    assert collect_sorted(
        store.read(tables.TRENDING_CASTS), "hash", "likes_count", "batch_tag"
    ) == [
        (None, None, None),
        ("a", 3, NOON_TAG),
        ("b", 6, NEXT_TAG),
        ("stored", None, None),
    ]
    quarantine = collect_sorted(
        store.read(tables.FEED_QUARANTINE), "response_id", "pos", "reason", "raw"
    )
    expected_quarantine = [
        (2, 2, "null_hash"),
        (3, 0, "malformed"),
        (5, -1, "bad_body"),
    ]
    assert [row[:3] for row in quarantine] == expected_quarantine
    assert (json.loads(quarantine[0][3]), quarantine[2][3]) == (record(None), "<html>")
    deliveries_df = store.read(tables.FEED_DELIVERIES).filter(
        f"batch_tag = '{NOON_TAG}'"
    )
    expected_deliveries = [("graph", 4, 1), ("model", 1, 0), ("native", 2, 1)]
    assert (
        collect_sorted(deliveries_df, "provider", "num_records", "num_kept")
        == expected_deliveries
    )


def test_ingest_is_idempotent_and_keeps_last_duplicate_from_first_run(
    seeded, responses
):
    trending.ingest_trending(seeded, responses)
    version = seeded.version
    trending.ingest_trending(seeded, responses)
    assert seeded.version == version
    assert_ingested(seeded)


def test_interrupted_ingest_resumes_without_data_loss_or_duplicates(
    spark, seeded, responses
):
    trending.ingest_trending(seeded, responses, [NOON_TAG])
    with patch.object(Transaction, "finish", side_effect=InterruptedError):
        with pytest.raises(InterruptedError):
            trending.ingest_trending(seeded, responses)
    reopened_store = Store(spark, seeded.root)
    trending.ingest_trending(reopened_store, responses)
    assert_ingested(reopened_store)


def test_run_without_casts_leaves_table_unchanged(spark, seeded):
    files = seeded.read(tables.TRENDING_CASTS).inputFiles()
    trending.ingest_trending(
        seeded, make_df(spark, "feed_responses", [make_response(1, body="{}")])
    )
    assert seeded.read(tables.TRENDING_CASTS).inputFiles() == files


def test_feed_upserts_are_idempotent(spark, seeded, responses):
    seeded.seed(
        tables.PROFILES,
        make_df(spark, "profiles", [(7, "newer", 1, NOON + 90 * MINUTE)]),
    )
    for _ in range(2):
        trending.refresh_trending_counts(seeded, responses)
        trending.refresh_profiles(seeded, responses)
        stored_rows = collect_sorted(
            seeded.read(tables.TRENDING_CASTS), "hash", "likes_count", "fid"
        )
        assert stored_rows == [
            (None, None, None),
            ("a", 5, 7),
            ("b", 6, 7),
            ("stored", 1, None),
        ]
        assert collect_sorted(seeded.read(tables.PROFILES), "username") == [("newer",)]


def test_hourly_command_ingests_landed_responses(spark, store, responses, warehouse_of):
    warehouse = warehouse_of(trending_casts=[("stored",), (None,)])
    files = trending.get_response_files(spark, store.root)
    for _ in range(2):
        files.replace(responses)
    assert collect_sorted(files.read()) == collect_sorted(responses)
    path_args = ["--warehouse", warehouse.root, "--store", store.root]
    assert (
        main(["bot-hourly", *path_args, "--landed", "--tags", NEXT_TAG, NOON_TAG]) == 0
    )
    assert_ingested(Store(spark, store.root))


def test_bot_job_selection_matches_sequential_runs_across_weeks_and_restarts(
    spark, store, warehouse_of
):
    rng = random.Random(3)
    hours = [NOON + n * HOUR for n in (0, 1, 2, 30, 167, 168, 169, 400)]
    tags = [f"{hour:%Y-%m-%d-%H}" for hour in hours]
    timestamps = [
        rng.choice(hours) + rng.choice([-90, 29, 30]) * MINUTE for _ in range(3_000)
    ]
    casts = [cast(f"h{n}", ts, rng.randrange(120)) for n, ts in enumerate(timestamps)]
    warehouse = warehouse_of(
        casts=casts,
        feed_responses=[make_response(n, tag=tag) for n, tag in enumerate(tags)],
        bot_casts=[(1, 0)],
        profiles=[(1,)],
    )
    expected, excluded_fids = [], {0, 1}
    for tag, hour in zip(tags, hours):
        counts = Counter(row["fid"] for row in casts if row["ts"] < hour + 30 * MINUTE)
        top_fids = sorted(
            counts.keys() - excluded_fids, key=lambda fid: (-counts[fid], fid)
        )[:2]
        expected += [
            (tag, rank, fid, counts[fid], 0) for rank, fid in enumerate(top_fids, 1)
        ]
        excluded_fids.update(top_fids)

    for requested_tags in (tags[:2], None, tags):
        run_bot_job(
            warehouse, Store(spark, store.root), requested_tags, profiles_per_run=2
        )
    final_store = Store(spark, store.root)
    assert collect_sorted(bot_job_report(final_store)) == expected
    assert collect_sorted(final_store.read(tables.PROFILES), "fid") == [
        (fid,) for fid in sorted(excluded_fids - {0})
    ]
