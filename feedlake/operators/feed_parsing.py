"""Parse raw feed bodies into typed, flat records, entirely inside the JVM.

The feed format distinguishes a missing key from a null, and the number 3 from the string "3".
`from_json` loses both distinctions, so bodies are parsed as variants and validated against the
schema declared here.
"""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class _JsonObjectSpec:
    """Schema of a JSON object in a record. `texts` and `integers` map its keys to output columns.

    Three fields are SQL expressions: `required` is true when the object must be present, `examined`
    is true when it should be validated and extracted, and `default` fills its columns when absent.
    """

    name: str
    path: str
    texts: dict[str, str] = field(default_factory=dict)
    integers: dict[str, str] = field(default_factory=dict)
    required: str = "false"
    examined: str = "true"
    default: str = "NULL"
    may_be_null: bool = False
    keys_optional: bool = False

    @property
    def values(self) -> list[tuple[str, str, str]]:
        """The JSON key, output column and SQL type of each field."""
        typed_mappings = ((self.texts, "STRING"), (self.integers, "BIGINT"))
        return [
            (key, column, sql_type)
            for mapping, sql_type in typed_mappings
            for key, column in mapping.items()
        ]


def _identity_mapping(*keys: str) -> dict[str, str]:
    return {key: key for key in keys}


_NO_LINK = "_embed.url IS NULL"
_OBJECT_SPECS = (
    _JsonObjectSpec(
        "_cast",
        "$",
        texts={"timestamp": "ts_text"}
        | _identity_mapping(
            "hash", "text", "parent_hash", "parent_url", "root_parent_url"
        ),
        required="true",
    ),
    _JsonObjectSpec(
        "_author",
        "$.author",
        texts=_identity_mapping("username"),
        integers=_identity_mapping("fid", "follower_count", "following_count"),
        required="true",
    ),
    _JsonObjectSpec("_profile", "$.author.profile"),
    _JsonObjectSpec("_location", "$.author.profile.location"),
    _JsonObjectSpec(
        "_address",
        "$.author.profile.location.address",
        texts={"country_code": "profile_country"},
        may_be_null=True,
    ),
    _JsonObjectSpec(
        "_embed", "$.embeds[0]", texts={"url": "embed_url"}, keys_optional=True
    ),
    _JsonObjectSpec(
        "_quote",
        "$.embeds[0].cast",
        texts={"hash": "embed_hash", "text": "embed_text"},
        examined=_NO_LINK,
    ),
    _JsonObjectSpec(
        "_quote_author",
        "$.embeds[0].cast.author",
        texts={"username": "embed_username"},
        integers={"fid": "embed_fid"},
        required="_quote IS NOT NULL",
        examined=_NO_LINK,
    ),
    _JsonObjectSpec(
        "_reactions",
        "$.reactions",
        integers=_identity_mapping("likes_count", "recasts_count"),
        default="0",
    ),
    _JsonObjectSpec(
        "_replies", "$.replies", integers={"count": "replies_count"}, default="0"
    ),
)

# Keep the wall-clock time as written and ignore any trailing time zone or offset.
_TIMESTAMP_PATTERN = (
    r"\A(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?)(Z|[+-]\d\d:\d\d)?\z"
)
_TIMESTAMP_EXPR = f"try_cast(regexp_extract(string(_cast.timestamp), r'{_TIMESTAMP_PATTERN}') AS timestamp_ntz)"

_RESPONSE_COLUMNS = ("response_id", "provider", "batch_tag", "fetched_at")
_IS_JSON = "try_variant_get(_json, '$[1]', 'bigint') <=> xxhash64(body)"


def with_json(responses: DataFrame) -> DataFrame:
    """Add `json`, the body as a variant; null unless the body is exactly one JSON value."""
    json_expr = f"if({_IS_JSON}, variant_get(_json, '$[0]'), NULL) AS json"
    return _with_wrapped_json(responses).selectExpr("* EXCEPT (_json)", json_expr)


def classify_bodies(responses: DataFrame) -> DataFrame:
    """Add `records`, the elements of a body's `casts` array, and the body's `status`.

    The status is 'bad' if the body is not JSON or `casts` is not an array, 'ok' if it has records,
    and 'empty' otherwise, including for any JSON without `casts`.
    """
    with_records = _with_wrapped_json(responses).selectExpr(
        "*", "try_variant_get(_json, '$[0].casts', 'array<variant>') AS records"
    )
    status_expr = f"""
        CASE WHEN NOT {_IS_JSON} THEN 'bad'
             WHEN records IS NOT NULL THEN if(size(records) > 0, 'ok', 'empty')
             WHEN variant_get(_json, '$[0].casts') IS NOT NULL THEN 'bad'
             ELSE 'empty' END AS status"""
    return with_records.selectExpr("*", status_expr).drop("_json")


def parse_responses(responses: DataFrame) -> DataFrame:
    """Parse responses into one row per record, or one row with a null `pos` if there are no records.

    In addition to the response columns and `status`, a row has either the flattened fields or an
    error message in `defect`. `raw` holds the JSON of a record that cannot be ingested, or the text
    of a bad body. A malformed record never affects any other record.
    """
    if 0 < len(responses.inputFiles()) < _default_parallelism(responses):
        responses = repartition_responses(responses)
    bodies = classify_bodies(responses).selectExpr(
        *_RESPONSE_COLUMNS,
        "status",
        "if(status = 'bad', body, NULL) AS bad_body",
        "records",
    )
    records = bodies.selectExpr(
        "* EXCEPT (records)", "posexplode_outer(records) AS (pos, record)"
    )
    extracted = records.selectExpr(
        "*", *map(_extract_object_expr, _OBJECT_SPECS)
    ).selectExpr("*", f"{_TIMESTAMP_EXPR} AS _ts")
    flattened = _with_defect(extracted).selectExpr(
        *_RESPONSE_COLUMNS,
        *("status", "pos", "defect", "bad_body", "record"),
        "if(defect IS NULL, _ts, NULL) AS ts",
        *(column for spec in _OBJECT_SPECS for column in _column_exprs(spec)),
    )
    raw_expr = "if(hash IS NULL, coalesce(bad_body, to_json(record)), NULL) AS raw"
    return flattened.selectExpr("* EXCEPT (bad_body, record)", raw_expr)


def repartition_responses(responses: DataFrame) -> DataFrame:
    """Repartition responses from a few files across all cores; parsing costs far more than shuffling."""
    return responses.repartition(_default_parallelism(responses), "response_id")


def _with_wrapped_json(responses: DataFrame) -> DataFrame:
    """Add `_json`, an array whose first element is the parsed body if `_IS_JSON` is true.

    Duplicate keys are valid JSON, and the last value is used. Spark only allows them through a
    session-level setting, which this function enables as a side effect.
    """
    responses.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # The parser stops after the first JSON value, so wrap the body in an array to reject trailing text.
    # Append the body's hash so that a body that closes the array early cannot pass as valid.
    parse_expr = "try_parse_json(concat('[', body, ',', string(xxhash64(body)), ']'))"
    return responses.selectExpr("*", f"{parse_expr} AS _json")


def _default_parallelism(df: DataFrame) -> int:
    return df.sparkSession.sparkContext.defaultParallelism


def _extract_object_expr(part: _JsonObjectSpec) -> str:
    """Build SQL to extract an object as a struct of variants; non-objects and missing keys are null."""
    fields = ", ".join(f"`{key}`: variant" for key, _, _ in part.values)
    return f"try_variant_get(record, '{part.path}', 'struct<{fields}>') AS {part.name}"


def _with_defect(df: DataFrame) -> DataFrame:
    """Add `defect`, the first validation error in each row.

    The checks run in single-row generators, which block predicate pushdown so that Spark cannot
    evaluate them twice. Using two keeps each one's generated code small enough for the JIT compiler.
    """
    schema_error_expr = f"if(pos IS NULL, NULL, coalesce({', '.join(map(_defect_expr, _OBJECT_SPECS))}))"
    first_error_expr = """
        CASE WHEN status = 'bad' THEN 'body is not JSON, or its casts is not an array'
             WHEN _misshapen IS NOT NULL THEN _misshapen
             WHEN _ts IS NULL AND schema_of_variant(_cast.timestamp) = 'STRING'
                 THEN '$.timestamp is not a valid time'
             WHEN _embed IS NULL AND variant_get(record, '$.embeds') IS NOT NULL
                 AND try_variant_get(record, '$.embeds', 'array<variant>') IS NULL
                 THEN '$.embeds is not an array' END"""
    schema_checked = df.selectExpr(
        "*", f"explode(array({schema_error_expr})) AS _misshapen"
    )
    return schema_checked.selectExpr(
        "*", f"explode(array({first_error_expr})) AS defect"
    )


def _defect_expr(part: _JsonObjectSpec) -> str:
    value = f"variant_get(record, '{part.path}')"
    is_present = f"{value} IS NOT NULL"
    if part.may_be_null:
        is_present += f" AND NOT is_variant_null({value})"
    missing_type = "VOID" if part.keys_optional else "ABSENT"
    type_checks = " ".join(
        f"""WHEN coalesce(schema_of_variant({part.name}.`{key}`), '{missing_type}')
                NOT IN ('{sql_type}', 'VOID')
            THEN '{part.path}.{key} is absent or not a {sql_type.lower()}'"""
        for key, _, sql_type in part.values
    )
    return f"""
        CASE WHEN NOT ({part.examined}) THEN NULL
             WHEN {part.name} IS NULL
                 THEN if({part.required} OR {is_present}, '{part.path} is not an object', NULL)
             {type_checks} END"""


def _column_exprs(part: _JsonObjectSpec) -> list[str]:
    return [f"""CASE WHEN pos IS NOT NULL AND defect IS NULL AND {part.examined} THEN
                if({part.name} IS NULL, {part.default}, try_cast({part.name}.`{key}` AS {sql_type}))
            END AS {column}""" for key, column, sql_type in part.values]
