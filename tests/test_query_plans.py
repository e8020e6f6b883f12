"""Test physical plan properties that cannot be verified from results on small datasets."""

import re

import pytest

from feedlake.operators.joins import repeated_join
from feedlake.queries.registry import QUERIES


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name",
    [
        *(
            "feed_flatten",
            "feed_run_dedup",
            "feed_run_counts",
            "author_identity_history",
        ),
        *("trending_top_k", "trending_lifespan", "trending_provider_overlap"),
        *("trending_link_hosts", "trending_quoted_authors"),
    ],
)
def test_feeds_are_parsed_once_without_python_udfs(spark, sample_folder, plan_of, name):
    plan = plan_of(QUERIES[name](spark, sample_folder))
    assert plan.count("parseJson") == 1 and "Python" not in plan


def test_scores_are_computed_once(spark, sample_folder, plan_of):
    assert (
        plan_of(QUERIES["score_features"](spark, sample_folder)).count("EvalPython")
        == 1
    )


@pytest.mark.parametrize(
    "name", ["hourly_top_casts", "topic_keywords", "trending_top_k"]
)
def test_top_k_limit_is_applied_before_shuffle(spark, sample_folder, plan_of, name):
    plan = plan_of(QUERIES[name](spark, sample_folder))
    assert re.search(r"WindowGroupLimit .*, 10, Partial", plan)


def test_repeated_join_does_not_reshuffle_cached_side(spark, plan_of):
    large_df = spark.range(30_000).selectExpr("if(id < 10000, 0, id) AS key", "id")
    with repeated_join(large_df, "key") as join:
        joined_df = join(spark.range(5).toDF("key"))
        plan_above_cache = plan_of(joined_df).partition("InMemoryTableScan")[0]
        assert joined_df.count() == 10_000
    assert "SortMergeJoin" in plan_above_cache and "Exchange" not in plan_above_cache
