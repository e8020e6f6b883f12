import pytest

from feedlake.llm.succession import with_next_row
from tests.building import collect_sorted
from tests.llm.corpus import (
    assert_no_python_udfs,
    make_documents_df,
    sort_rows,
    make_edge_case_rows,
    with_conflicting_columns,
)


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(None, "b"), (None, "a")],
        make_edge_case_rows(),
        [(n * n - 99, f"t{n}") for n in range(500)],
    ],
    ids=["empty", "no ids", "odd", "many"],
)
def test_pairs_each_row_with_next_and_wraps_around(spark, rows):
    sorted_rows = sorted(
        rows, key=lambda row: (row[0] is None, -(row[0] or 0), row[1] or "")
    )
    expected = [
        (*row, next_row[1])
        for row, next_row in zip(sorted_rows, sorted_rows[1:] + sorted_rows[:1])
    ]
    paired_df = with_next_row(
        with_conflicting_columns(make_documents_df(spark, rows)), "text"
    )
    assert collect_sorted(paired_df, "doc_id", "text", "next.text") == sort_rows(
        expected
    )
    assert_no_python_udfs(paired_df)
