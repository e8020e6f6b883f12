import random
import statistics
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, sha1, spark_partition_id

from feedlake.operators.bounds import BROADCAST_LIMIT_SETTING, collect_at_most
from feedlake.operators.joins import (
    find_hot_keys,
    join_dimension,
    bloom_prefilter,
    salted_join,
)
from feedlake.operators.merge import increment, get_new_rows, overwrite, upsert
from feedlake.operators.overlap import closest_channels, jaccard
from feedlake.operators.quantiles import exact_median
from feedlake.operators.runs import Run, assign_runs, get_scheduled_runs
from tests.building import (
    HOUR,
    MINUTE,
    NOON,
    NOON_TAG,
    MICROSECOND,
    cast,
    make_df,
    collect_sorted,
    session_settings,
    session_settings,
)

KEYED_SCHEMA = "key string, n bigint"


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows share one key and a third have a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id END AS key"
    return spark.range(30_000).selectExpr(key_expr, "id")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    lookup_df = spark.range(200).selectExpr("id % 100 AS key", "id AS value")
    assert collect_sorted(salted_join(skewed, lookup_df, "key", how)) == collect_sorted(
        skewed.join(lookup_df, "key", how)
    )


@pytest.mark.usefixtures("without_broadcasts")
def test_dimension_join_salts_hot_keys_when_too_large_to_broadcast(spark, skewed):
    assert len(find_hot_keys(skewed, "key")) == 2
    assert find_hot_keys(skewed, "id") == {}
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = join_dimension(
            skewed, spark.range(100).selectExpr("id AS key", "1 AS v"), "key", "left"
        )
        partition_stats = (
            joined_df.groupBy(spark_partition_id())
            .agg(count("*"), F.sum("v"))
            .collect()
        )
    assert max(row[1] for row in partition_stats) < 30_000 / 5


def test_get_new_rows_ignores_null_keys_on_either_side(spark):
    target_df = make_df(spark, KEYED_SCHEMA, [("a", 1), (None, 1)])
    source_df = make_df(spark, KEYED_SCHEMA, [("a", 2), ("b", 2), (None, 2)])
    assert collect_sorted(get_new_rows(target_df, source_df, "key")) == [("b", 2)]


def test_increment_sums_deltas_and_preserves_null_counters(spark):
    target_df = make_df(
        spark, KEYED_SCHEMA, [("a", 10), ("a", None), ("b", 2**31), ("c", 1), (None, 1)]
    )
    deltas_df = make_df(
        spark, KEYED_SCHEMA, [("a", 2), ("a", 3), ("b", 1), ("z", 9), (None, 9)]
    )
    incremented_df = increment(target_df, deltas_df, "key", counter="n", by="n")
    assert collect_sorted(incremented_df) == [
        (None, 1),
        ("a", None),
        ("a", 15),
        ("b", 2**31 + 1),
        ("c", 1),
    ]


def test_increment_by_null_sets_counter_to_null(spark):
    target_df = make_df(spark, KEYED_SCHEMA, [("a", 1), ("b", 1), ("c", 1)])
    deltas_df = make_df(spark, KEYED_SCHEMA, [("a", None), ("b", 2), ("b", None)])
    incremented_df = increment(target_df, deltas_df, "key", counter="n", by="n")
    assert collect_sorted(incremented_df) == [("a", None), ("b", None), ("c", 1)]


def test_overwrite_raises_when_multiple_source_rows_match(spark):
    target_df = make_df(spark, KEYED_SCHEMA, [("a", 1)])
    unmatched_df = make_df(spark, KEYED_SCHEMA, [("z", 8), ("z", 9)])
    assert collect_sorted(overwrite(target_df, unmatched_df, "key")) == [("a", 1)]
    with pytest.raises(Exception, match="several source rows have key a"):
        overwrite(
            target_df, make_df(spark, KEYED_SCHEMA, [("a", 8), ("a", 9)]), "key"
        ).collect()


def test_overwrite_applies_null_values_and_does_not_insert(spark):
    target_df = make_df(spark, KEYED_SCHEMA, [("a", 1), ("a", 2), ("b", 3), ("c", 4)])
    source_df = make_df(spark, KEYED_SCHEMA, [("a", 9), ("b", None), ("z", 9)])
    assert collect_sorted(overwrite(target_df, source_df, "key")) == [
        ("a", 9),
        ("a", 9),
        ("b", None),
        ("c", 4),
    ]


def test_upsert_updates_only_specified_columns_when_condition_holds(spark):
    schema = KEYED_SCHEMA + ", note string"
    target_df = make_df(
        spark, schema, [(key, 5, "old") for key in (None, "a", "b", "c")]
    )
    source_df = make_df(
        spark, schema, [("a", 6, "new"), ("b", 4, "new"), ("d", None, None)]
    )
    merged_df = upsert(
        target_df, source_df, ["key"], ["n"], only_if=col("new.n") > col("old.n")
    )
    assert collect_sorted(merged_df) == [
        (None, 5, "old", "kept"),
        ("a", 6, "old", "updated"),
        ("b", 5, "old", "kept"),
        ("c", 5, "old", "kept"),
        ("d", None, None, "inserted"),
    ]


def test_run_retries_are_deduplicated_by_latest_start_time(spark):
    attempts = [
        (1, NOON + 45 * MINUTE, NOON + 4 * HOUR),
        (2, NOON + MINUTE, NOON + 3 * HOUR),
    ]
    assert get_scheduled_runs(make_df(spark, "job_runs", attempts)) == [
        Run(NOON_TAG, NOON + 4 * HOUR)
    ]


@pytest.mark.parametrize("lag", [timedelta(0), 74 * HOUR])
def test_runs_cover_half_open_two_hour_windows_that_may_overlap(spark, lag):
    offsets = {
        "before": -MICROSECOND,
        "first": 0 * HOUR,
        "both": HOUR,
        "second": 2 * HOUR,
        "x": 3 * HOUR,
    }
    casts_df = make_df(
        spark,
        "casts",
        [cast(name, NOON - lag + offset) for name, offset in offsets.items()],
    )
    assigned_df = assign_runs(
        casts_df, [Run.at(NOON + 45 * MINUTE), Run.at(NOON + HOUR)], lag
    )
    assert collect_sorted(assigned_df, "batch_tag", "hash") == [
        (NOON_TAG, "both"),
        (NOON_TAG, "first"),
        ("2025-02-01-13", "both"),
        ("2025-02-01-13", "second"),
    ]


def test_collect_at_most_raises_instead_of_truncating(spark):
    assert len(collect_at_most(spark.range(3), 3, "rows")) == 3
    with pytest.raises(ValueError, match="more than 2 rows"):
        collect_at_most(spark.range(3), 2, "rows")


def test_exact_median_matches_statistics_median(spark):
    rng = random.Random(1)
    bounds = [3, 100_000, 2**45]
    groups = {
        group: [
            rng.randint(-bounds[group % 3], bounds[group % 3]) for _ in range(1 + group)
        ]
        for group in range(40)
    }
    counts = Counter(
        (group, value) for group, values in groups.items() for value in values
    )
    counts_df = make_df(
        spark, "g bigint, v bigint, n bigint", [(*key, n) for key, n in counts.items()]
    )
    expected = [(group, statistics.median(values)) for group, values in groups.items()]
    assert collect_sorted(exact_median(counts_df, ["g"], "v", "n")) == expected


def test_shared_author_counts_match_brute_force(spark):
    rng = random.Random(2)
    usage = {
        fid: {f"c{rng.randrange(2_500)}" for _ in range(6)} | {"all"}
        for fid in range(700)
    }
    usage_rows = [
        (fid, channel) for fid, channels in usage.items() for channel in channels
    ]
    expected = Counter(
        (a, b) for channels in usage.values() for a in channels for b in channels
    )
    usage_df = make_df(
        spark, "fid bigint, channel string", usage_rows + usage_rows[:50]
    )
    shared_counts = {
        (a, b): n
        for a, _, b, n, _ in closest_channels(usage_df, 2_500, jaccard).collect()
    }
    assert shared_counts == {(a, b): n for (a, b), n in expected.items() if a != b}


def test_bloom_prefilter_filters_when_keys_exceed_broadcast_limit(spark):
    df = spark.range(200_000).select(sha1(col("id").cast("string")).alias("key"), "id")
    with session_settings(spark, {BROADCAST_LIMIT_SETTING: "50000"}):
        filtered_df = bloom_prefilter(df, df.filter("id < 20000"), "key")
    assert filtered_df.columns == df.columns
    assert (
        filtered_df.filter("id < 20000").count() == 20_000
        and filtered_df.count() < 22_000
    )
