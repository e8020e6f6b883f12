"""Test that corpus queries expressible in SQL match their reference SQL definitions."""

import duckdb
import pyarrow as pa
import pytest

from feedlake.llm import definitions, queries
from tests.comparing import assert_same_rows
from tests.llm.corpus import make_documents_df, make_edge_case_rows


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(
            queries.quality_verdicts, definitions.QUALITY_VERDICTS_SQL, id="quality"
        ),
        pytest.param(
            queries.substring_removals,
            definitions.SUBSTRING_REMOVALS_SQL,
            id="passages",
        ),
        pytest.param(
            queries.similar_set_groups, definitions.SIMILAR_SET_GROUPS_SQL, id="sets"
        ),
    ],
)
def test_query_matches_sql_on_sample_and_edge_cases(
    spark, sample_folder, tmp_path, query, sql
):
    edge_case_docs = make_documents_df(
        spark, [(-n, text) for n, (_, text) in enumerate(make_edge_case_rows()[:-1], 1)]
    )
    docs = (
        queries.read_table(spark, sample_folder)
        .select("doc_id", "text")
        .union(edge_case_docs)
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    with duckdb.connect() as connection:
        connection.register("documents", docs.toArrow())
        assert_same_rows(
            query(spark, str(tmp_path)).toArrow(), pa.table(connection.sql(sql))
        )


def test_compressed_vectors_match_sql_on_sample_and_edge_cases(
    spark, sample_folder, tmp_path
):
    sample = queries.read_table(spark, sample_folder, "embeddings")
    invalid_vectors = [
        [value, *[0.1] * 63] for value in (None, float("nan"), float("-inf"))
    ]
    edge_cases = [None, *invalid_vectors, [0.0] * 64, [-0.001] * 64, [-0.001] * 64]
    rows = [(-n, vector, None) for n, vector in enumerate(edge_cases, 1)]
    vectors = sample.union(spark.createDataFrame(rows, sample.schema))
    vectors.write.parquet(str(tmp_path / "embeddings.parquet"))
    with duckdb.connect() as connection:
        connection.register("embeddings", vectors.toArrow())
        expected = pa.table(connection.sql(definitions.COMPRESSED_VECTORS_SQL))
    assert_same_rows(
        queries.compressed_vectors(spark, str(tmp_path)).toArrow(), expected
    )
