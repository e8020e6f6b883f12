"""Test that every query with a SQL definition returns exactly the same rows as that SQL."""

import pytest

from feedlake.queries.definitions import load_definition, has_definition
from feedlake.queries.feeds import feed_rejects
from feedlake.queries.registry import QUERIES
from tests.building import session_settings
from tests.comparing import assert_same_rows, run_sql

QUERIES_WITH_SQL = [name for name in QUERIES if has_definition(name)]


@pytest.mark.usefixtures("without_broadcasts")
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_edge_cases_in_non_utc_time_zone(
    spark, awkward_folder, name
):
    with session_settings(spark, {"spark.sql.session.timeZone": "America/St_Johns"}):
        result = QUERIES[name](spark, awkward_folder).toArrow()
    assert result.num_rows > 0
    assert_same_rows(result, run_sql(load_definition(name), awkward_folder))


@pytest.mark.parametrize("tables", ["sample_folder", "awkward_folder"])
def test_reject_reasons_match_sql_and_include_details(spark, request, tables):
    folder = request.getfixturevalue(tables)
    rejects = feed_rejects(spark, folder).toArrow()
    assert all(rejects["detail"].to_pylist())
    expected = run_sql(load_definition("feed_reject_reasons"), folder)
    assert_same_rows(rejects.drop_columns("detail"), expected)
