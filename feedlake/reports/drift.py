"""Profile the fields and types in provider responses to detect schema drift.

Unlike ingestion, this assumes no schema. Each response body is parsed once and flattened level by
level inside the JVM, to any nesting depth.
"""

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from feedlake.operators.feed_parsing import with_json
from feedlake.sources.scratch import materialize

INVALID = "invalid"

_RESPONSE_KEY_COLUMNS = ("provider", "batch_tag", "response_id")
# Matches the nesting depth of a well-formed feed, so it is flattened in a single pass.
_LEVELS_PER_PASS = 8

_JSON_TYPE_SQL = """
    CASE WHEN members IS NOT NULL THEN 'object'
         WHEN elements IS NOT NULL THEN 'array'
         ELSE decode(schema_of_variant(rest), 'VOID', 'null', 'STRING', 'string',
                     'BOOLEAN', 'boolean', 'number') END"""
_CHILDREN_SQL = """
    coalesce(transform(map_entries(members), m -> struct(concat('.', m.key) AS step, m.value AS v)),
             transform(elements, e -> struct('[]' AS step, e AS v)))"""


def flatten_json_values(responses: DataFrame) -> DataFrame:
    """Return one row per JSON value, with its response key, `path` and `json_type`.

    Paths start at `$` and append `.key` for object members and `[]` for array elements. Duplicate
    keys keep only the last value. A body that is not exactly one JSON value produces a single row
    with path `$` and type 'invalid'.
    """
    return reduce(DataFrame.union, _iter_flatten_passes(responses))


def schema_drift(json_values: DataFrame) -> DataFrame:
    """Return value counts, file counts and first/last batch tags per provider, path and type."""
    per_file = json_values.groupBy(*_RESPONSE_KEY_COLUMNS, "path", "json_type").count()
    return per_file.groupBy("provider", "path", "json_type").agg(
        F.sum("count").alias("num_values"),
        count("*").alias("num_files"),
        F.min("batch_tag").alias("first_tag"),
        F.max("batch_tag").alias("last_tag"),
    )


def find_invalid_responses(json_values: DataFrame) -> DataFrame:
    """Return the keys of responses that `flatten_json_values` marked as invalid JSON."""
    return json_values.filter(col("json_type") == INVALID).select(
        *_RESPONSE_KEY_COLUMNS
    )


def _iter_flatten_passes(responses: DataFrame) -> Iterator[DataFrame]:
    """Yield each pass's typed rows. Pending rows have no `json_type` and a value in `rest`."""
    json_type_sql = f"if(json IS NULL, '{INVALID}', NULL) AS json_type"
    nodes = with_json(responses).selectExpr(
        *_RESPONSE_KEY_COLUMNS, "'$' AS path", json_type_sql, "json AS rest"
    )
    while True:
        for _ in range(_LEVELS_PER_PASS):
            nodes = _flatten_one_level(nodes)
        nodes = materialize(nodes, "json-values")
        yield nodes.filter("json_type IS NOT NULL").drop("rest")
        if (nodes := nodes.filter("json_type IS NULL")).isEmpty():
            return


def _flatten_one_level(nodes: DataFrame) -> DataFrame:
    """Infer the type of each pending row and explode its children into new pending rows."""
    unpacked_nodes = nodes.selectExpr(
        "*",
        "try_cast(rest AS map<string, variant>) AS members",
        "try_cast(rest AS array<variant>) AS elements",
    )
    typed_nodes = unpacked_nodes.selectExpr(
        *_RESPONSE_KEY_COLUMNS,
        "path",
        f"coalesce(json_type, {_JSON_TYPE_SQL}) AS json_type",
        f"array_prepend({_CHILDREN_SQL}, NULL) AS family",
    )
    return typed_nodes.selectExpr(
        "* EXCEPT (family)", "explode_outer(family) AS child"
    ).selectExpr(
        *_RESPONSE_KEY_COLUMNS,
        "concat_ws('', path, child.step) AS path",
        "if(child IS NULL, json_type, NULL) AS json_type",
        "child.v AS rest",
    )
