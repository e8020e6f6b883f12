"""Test raw response files and JSON schema drift reports. The edge-case bodies are synthetic."""

import json
from collections import Counter, defaultdict
from pathlib import Path

import pytest

from feedlake.cli import main
from feedlake.plans import tables
from feedlake.queries.feeds import feed_schema_drift
from feedlake.sources.raw_responses import RawResponses
from feedlake.sources.store import Store
from tests.building import NOON_TAG, make_df, record, make_response, collect_sorted
from tests.comparing import fetch_sql_rows

JSON_TYPE_NAMES = {
    dict: "object",
    list: "array",
    str: "string",
    bool: "boolean",
    type(None): "null",
}
EDGE_CASE_BODIES = [
    *(None, "", " ", "null", "true", "-1.5e999", '"text"', "[]", "{}", "NaN"),
    *("{} {}", "1,2", "[1,]", '{"casts": [{"a": 1'),
    '{"a": {"b": 1}, "a": [[null, "x"], []], "A": 12345678901234567890123456789012345678901}',
    '\n{"a.b": 1,\r\n "a": {"b": 2.0}, "": {"": "{}"}, "\\u00e9\\n\\"[]": false, "日本": "[1]"}\n',
    '{"k":' * 9 + "[[0, {}]]" + "}" * 9,
]


def iter_json_values(value, path="$"):
    yield path, JSON_TYPE_NAMES.get(type(value), "number")
    if isinstance(value, dict):
        for key, member in value.items():
            yield from iter_json_values(member, f"{path}.{key}")
    elif isinstance(value, list):
        for element in value:
            yield from iter_json_values(element, f"{path}[]")


def compute_expected_drift(folder):
    occurrences = defaultdict(list)
    responses_sql = "SELECT provider, batch_tag, body FROM feed_responses"
    for provider, tag, body in fetch_sql_rows(
        f"{responses_sql} WHERE body != ''", folder
    ):
        try:
            counts = Counter(iter_json_values(json.loads(body, parse_constant=int)))
        except ValueError:
            counts = {("$", "invalid"): 1}
        for path_and_type, count in counts.items():
            occurrences[provider, *path_and_type].append((tag, count))
    return sorted(
        (
            *key,
            sum(count for _, count in responses),
            len(responses),
            min(responses)[0],
            max(responses)[0],
        )
        for key, responses in occurrences.items()
    )


def test_schema_drift_matches_python_reference_on_sample_feeds(spark, sample_folder):
    assert collect_sorted(
        feed_schema_drift(spark, sample_folder)
    ) == compute_expected_drift(sample_folder)


@pytest.mark.parametrize("bodies", [EDGE_CASE_BODIES * 2, []], ids=["odd", "none"])
def test_schema_drift_matches_python_reference_on_edge_cases(
    spark, warehouse_of, bodies
):
    rows = [
        make_response(n, tag=f"2025-02-01-1{n % 3}", body=body)
        for n, body in enumerate(bodies)
    ]
    folder = warehouse_of(feed_responses=rows).root
    assert collect_sorted(feed_schema_drift(spark, folder)) == compute_expected_drift(
        folder
    )


def test_raw_files_store_body_verbatim_and_metadata_in_path(spark, tmp_path):
    rows = [
        make_response(-n, provider="a/b +é%=", body=body)
        for n, body in enumerate(EDGE_CASE_BODIES)
    ]
    responses_df = make_df(spark, "feed_responses", rows)
    files = RawResponses(spark, f"{tmp_path}/a b")
    assert files.write(responses_df) == files.write(responses_df) == len(rows) - 2
    saved_bodies = sorted(
        path.read_bytes().decode() for path in tmp_path.rglob("*") if path.is_file()
    )
    assert saved_bodies == sorted(filter(None, EDGE_CASE_BODIES))
    columns = "response_id", "provider", "batch_tag", "body"
    assert collect_sorted(files.read([NOON_TAG]), *columns) == collect_sorted(
        responses_df.filter("body != ''"), *columns
    )
    assert collect_sorted(files.read(["another run"])) == []


def test_provider_files_are_ingested_and_only_malformed_ones_quarantined(
    spark, store, warehouse_of
):
    raw_dir = Path(store.root, "raw")
    contents = {
        "native/1.json": json.dumps(
            {"casts": [record("a", 1), record("b")]}, indent=2
        ).encode(),
        "model/latest.json": json.dumps({"casts": [record("a", 5)]}, indent=2).encode(),
        "graph/2.json": b'{"casts": [\n',
        "graph/3.json": b'{"casts": "\xff"}',
    }
    for name, content in contents.items():
        path = raw_dir / f"batch_tag={NOON_TAG}/provider={name}"
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
    path_args = ["--raw", str(raw_dir), "--store", store.root]
    assert main(["bot-hourly", "--warehouse", warehouse_of().root, *path_args]) == 0
    assert main(["audit-feeds", *path_args, "--tags", NOON_TAG]) == 0
    store = Store(spark, store.root)
    assert collect_sorted(store.read(tables.TRENDING_CASTS), "hash", "likes_count") == [
        ("a", 5),
        ("b", 1),
    ]
    for table in (tables.FEED_QUARANTINE, tables.INVALID_RESPONSES):
        assert collect_sorted(store.read(table), "provider", "response_id") == [
            ("graph", 2),
            ("graph", 3),
        ]
