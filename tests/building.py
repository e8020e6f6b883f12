"""Test data builders. All users, texts and addresses in the tests are synthetic."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from feedlake.sources.warehouse import SCHEMAS

NOON = datetime(2025, 2, 1, 12)
NOON_TAG = "2025-02-01-12"
MICROSECOND = timedelta(microseconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<float>": pa.list_(pa.float32()),
}


def cast(hash, ts=NOON, fid=1, **others) -> dict:
    return {"hash": hash, "ts": ts, "fid": fid, "received_at": ts, **others}


def make_reaction(
    reaction_id, target_hash, ts=NOON, kind="like", fid=2, **others
) -> dict:
    base_fields = {"reaction_id": reaction_id, "target_hash": target_hash, "kind": kind}
    return {**base_fields, "fid": fid, "ts": ts, "received_at": ts, **others}


def make_action(id, channel=None, category=None, count=0) -> dict:
    return {
        "id": id,
        "count_channel": channel,
        "count_category": category,
        "count_casts": count,
    }


def make_feature_row(row_id, hash, tag=NOON_TAG, fid="1", **cells) -> dict:
    return {"row_id": row_id, "batch_tag": tag, "hash": hash, "fid": fid, **cells}


def make_vector(*leading_values: float) -> list[float]:
    return [*leading_values, *[0.0] * (16 - len(leading_values))]


def make_model_vector(kind, code, weights, bias=0.0) -> dict:
    return {
        "name": f"{kind}{code}",
        "kind": kind,
        "code": code,
        "bias": bias,
        "weights": weights,
    }


def record(hash="a", likes=1, fid=7, **others) -> dict:
    """Build a valid feed record."""
    return {
        "timestamp": "2025-02-01T11:30:00.000Z",
        "hash": hash,
        "text": "hello",
        "parent_hash": None,
        "parent_url": None,
        "root_parent_url": None,
        "author": {
            "fid": fid,
            "username": "ann",
            "follower_count": 10,
            "following_count": 20,
        },
        "reactions": {"likes_count": likes, "recasts_count": 2},
        "replies": {"count": 3},
        **others,
    }


def make_response(
    response_id, records=(), provider="native", tag=NOON_TAG, **others
) -> dict:
    fetched_at = datetime.strptime(tag, "%Y-%m-%d-%H") + 30 * MINUTE
    metadata = {"response_id": response_id, "provider": provider, "batch_tag": tag}
    return {
        **metadata,
        "fetched_at": fetched_at,
        "body": json.dumps({"casts": records}),
        **others,
    }


def make_df(spark: SparkSession, schema: str, rows: list) -> DataFrame:
    """Create a DataFrame from dicts or tuples. `schema` is a DDL string or an input table name."""
    schema = SCHEMAS.get(schema, schema)
    return spark.createDataFrame(_make_arrow_table(schema, rows), schema)


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted with nulls first."""
    rows = map(tuple, df.select(*columns or "*").collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def write_warehouse(warehouse_dir: Path, **tables: list) -> str:
    for name, schema in SCHEMAS.items():
        pq.write_table(
            _make_arrow_table(schema, tables.get(name, [])),
            warehouse_dir / f"{name}.parquet",
        )
    return str(warehouse_dir)


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _make_arrow_table(schema: str, rows: list) -> pa.Table:
    fields = {
        name: _ARROW_TYPES[data_type]
        for name, data_type in map(str.split, schema.split(","))
    }
    records = [row if isinstance(row, dict) else dict(zip(fields, row)) for row in rows]
    return pa.Table.from_pylist(records, pa.schema(fields))
