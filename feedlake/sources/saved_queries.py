"""Named SQL queries that run against the warehouse with bound parameters."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from feedlake.sources.metrics import ObservedMetrics
from feedlake.sources.scratch import materialize
from feedlake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

TEXT_TYPES = (str,)
NUMBER_TYPES = (int, float)
ParameterTypes = Mapping[str, tuple[type, ...]]


@dataclass(frozen=True)
class SavedQuery:
    """A SQL template that references warehouse tables as `{table}` and parameters as `:name`.

    `{table_days}` is the table pruned to the daily partitions from `:ts_from` to `:ts_to`.
    """

    sql: str
    tables: tuple[str, ...]
    required: ParameterTypes
    optional: ParameterTypes = field(default_factory=dict)


_DAYS_SUFFIX = "_days"
_WINDOW_PARAMETERS = {"ts_from": TEXT_TYPES, "ts_to": TEXT_TYPES}
_WINDOW_PREDICATE = (
    "ts >= CAST(:ts_from AS timestamp_ntz) AND ts < CAST(:ts_to AS timestamp_ntz)"
)
_FIRST_TAG, _LAST_TAG = (
    f"replace(left(string({time}), 13), ' ', '-')"
    for time in (
        "to_timestamp_ntz(:ts_from) - INTERVAL 1 HOUR",
        "to_timestamp_ntz(:ts_to)",
    )
)

SAVED_QUERIES = {
    "casts_in_window": SavedQuery(
        f"""SELECT hash, ts, fid, text, parent_hash, parent_url, root_parent_url
            FROM {{casts_days}}
            WHERE {_WINDOW_PREDICATE} AND (:fid IS NULL OR fid = :fid)""",
        tables=("casts_days",),
        required=_WINDOW_PARAMETERS,
        optional={"fid": NUMBER_TYPES},
    ),
    "category_activity": SavedQuery(
        # The `batch_tag` bounds are implied by the `ts` bounds and enable partition pruning.
        f"""SELECT batch_tag, category, count(DISTINCT hash) AS num_casts
            FROM IDENTIFIER(:feature_table)
            WHERE {_WINDOW_PREDICATE} AND batch_tag BETWEEN {_FIRST_TAG} AND {_LAST_TAG}
            GROUP BY batch_tag, category""",
        tables=(),
        required={**_WINDOW_PARAMETERS, "feature_table": TEXT_TYPES},
    ),
    "author_engagement": SavedQuery(
        f"""WITH events AS (
                SELECT DISTINCT string(reaction_id), target_hash AS hash, kind FROM {{reactions}}
                WHERE ts < CAST(:ts_limit AS timestamp_ntz) AND target_hash IS NOT NULL
                UNION ALL
                SELECT DISTINCT hash, parent_hash, 'reply' FROM {{casts}}
                WHERE ts < CAST(:ts_limit AS timestamp_ntz) AND parent_hash IS NOT NULL
            ),
            counts AS (
                SELECT hash, count_if(kind = 'reply') AS replies, count_if(kind = 'like') AS likes,
                       count_if(kind = 'recast') AS recasts
                FROM events
                GROUP BY hash
            )
            SELECT hash, nvl(replies, 0) AS num_replies, nvl(likes, 0) AS num_likes,
                   nvl(recasts, 0) AS num_recasts
            FROM (SELECT DISTINCT hash FROM {{casts_days}} WHERE {_WINDOW_PREDICATE} AND fid = :fid)
            LEFT JOIN counts USING (hash)""",
        tables=("casts", "casts_days", "reactions"),
        required={**_WINDOW_PARAMETERS, "ts_limit": TEXT_TYPES, "fid": NUMBER_TYPES},
    ),
}


def run_saved_query(
    warehouse: Warehouse,
    name: str,
    parameters: Mapping[str, str | int | float | None],
    catalog: Mapping[str, SavedQuery] = SAVED_QUERIES,
) -> DataFrame:
    """Return a lazy DataFrame for a saved query, with null markers converted to nulls.

    Parameters are bound rather than interpolated into the SQL, so they can safely contain quotes.
    """
    if name not in catalog:
        raise KeyError(
            f"no saved query {name!r}; there are {', '.join(sorted(catalog))}"
        )
    query = catalog[name]
    bound_params = _bind_parameters(query, parameters)
    tables = {
        table: _resolve_table(warehouse, table, bound_params) for table in query.tables
    }
    return warehouse.spark.sql(query.sql, args=bound_params, **tables)


def fetch_saved_query(
    warehouse: Warehouse,
    name: str,
    parameters: Mapping[str, str | int | float | None],
    catalog: Mapping[str, SavedQuery] = SAVED_QUERIES,
) -> DataFrame:
    """Materialize a saved query's result and log the row count observed by the same job."""
    metrics = ObservedMetrics(run_saved_query(warehouse, name, parameters, catalog))
    result_df = materialize(metrics.rows, "saved-query")
    log.info("saved query %s fetched %d rows", name, metrics.figures["rows"])
    return result_df


def _resolve_table(warehouse: Warehouse, name: str, params: Mapping) -> DataFrame:
    if not name.endswith(_DAYS_SUFFIX):
        return warehouse.table(name)
    return warehouse.days_between(
        name.removesuffix(_DAYS_SUFFIX), params["ts_from"], params["ts_to"]
    )


def _bind_parameters(query: SavedQuery, parameters: Mapping) -> dict:
    provided = {name: value for name, value in parameters.items() if value is not None}
    if missing := query.required.keys() - provided.keys():
        raise ValueError(f"missing parameters: {', '.join(sorted(missing))}")
    declared_types = {**query.required, **query.optional}
    for name, value in provided.items():
        if name not in declared_types:
            raise ValueError(f"unknown parameter: {name}")
        if not isinstance(value, declared_types[name]):
            raise TypeError(f"parameter {name} cannot be a {type(value).__name__}")
    return {name: provided.get(name) for name in declared_types}
