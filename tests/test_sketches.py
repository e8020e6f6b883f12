"""Verify that approximate results stay within their stated error bounds."""

import random
from collections import Counter, defaultdict

import pytest

from feedlake.queries import reports
from tests.building import HOUR, NOON, MICROSECOND, cast, make_reaction, write_warehouse

CHANNELS = [("big", "u"), ("twin", "u"), ("small", "v"), ("lost", None)]


@pytest.fixture(scope="module")
def data(tmp_path_factory):
    """Generate enough users and targets to push every sketch beyond its exact-mode capacity."""
    rng = random.Random(6)
    urls = ["u"] * 20 + ["v", "w", "<nil>", None]
    casts = [
        cast(
            f"h{n}",
            NOON + rng.randrange(30) * HOUR,
            rng.randrange(40_000),
            root_parent_url=rng.choice(urls),
        )
        for n in range(50_000)
    ]
    reactions = []
    for n in range(90_000):
        target = casts[
            int(50_000 ** rng.random()) - 1 if n % 3 else rng.randrange(50_000)
        ]
        ts = target["ts"] + int(rng.expovariate(1e-10) - 1e8) * MICROSECOND
        kind = rng.choice(["like", "recast"])
        reactions.append(
            make_reaction(n, target["hash"], ts, kind, rng.randrange(40_000))
        )
    unmatched_reactions = [make_reaction(-1, None), make_reaction(-2, "<nil>")]
    warehouse_dir = write_warehouse(
        tmp_path_factory.mktemp("large"),
        casts=casts + casts[:500],
        reactions=reactions + unmatched_reactions + reactions[:1] * 3_000,
        channels=CHANNELS,
    )
    return warehouse_dir, {row["hash"]: row for row in casts}, reactions


def get_matching_channel_ids(row):
    return [
        channel_id
        for channel_id, url in CHANNELS
        if url and url == row["root_parent_url"]
    ]


def assert_close_to_set_sizes(estimates, exact_sets):
    assert estimates.keys() == exact_sets.keys()
    errors = [
        (abs(estimates[key] - len(members)), len(members))
        for key, members in exact_sets.items()
    ]
    assert all(error <= max(0.05 * size, 2) for error, size in errors)


def test_approx_channel_authors_within_error_bounds(spark, data):
    warehouse_dir, casts, _ = data
    authors, cast_counts = defaultdict(set), Counter()
    for row in casts.values():
        day = f"{row['ts']:%Y-%m-%d}"
        periods = {
            "window": f"{day}-{row['ts'].hour // 2 * 2:02d}",
            "day": day,
            "all": "all",
        }
        for key in (
            (channel_id, *period)
            for channel_id in get_matching_channel_ids(row)
            for period in periods.items()
        ):
            authors[key].add(row["fid"])
            cast_counts[key] += 1
    actual = reports.approx_channel_authors(spark, warehouse_dir).collect()
    assert {row[:3]: row.num_casts for row in actual} == cast_counts
    assert_close_to_set_sizes({row[:3]: row.approx_authors for row in actual}, authors)


def test_approx_author_audience_within_error_bounds(spark, data):
    warehouse_dir, casts, reactions = data
    audiences = defaultdict(set)
    for row in reactions:
        if (author := casts[row["target_hash"]]["fid"]) != row["fid"]:
            audiences[author].add(row["fid"])
    estimates = dict(reports.approx_author_audience(spark, warehouse_dir).collect())
    assert_close_to_set_sizes(estimates, audiences)


def test_audience_includes_repliers_and_excludes_self_replies(spark, warehouse_of):
    replies = [
        cast(f"r{n}", fid=fid, parent_hash="a") for n, fid in enumerate([1, 2, 3, 3])
    ]
    warehouse = warehouse_of(
        casts=[cast("a"), *replies], reactions=[make_reaction(1, "a", fid=2)]
    )
    assert reports.approx_author_audience(spark, warehouse.root).collect() == [(1, 2)]


def test_approx_delay_quantiles_within_rank_error_bounds(spark, data):
    warehouse_dir, casts, reactions = data
    delays = defaultdict(list)
    for row in reactions:
        target = casts[row["target_hash"]]
        for channel_id in get_matching_channel_ids(target):
            delays[channel_id, row["kind"]].append(
                (row["ts"] - target["ts"]).total_seconds()
            )
    actual = reports.approx_reaction_delay_quantiles(spark, warehouse_dir).collect()
    assert {row[:2]: row.num_reactions for row in actual} == {
        k: len(v) for k, v in delays.items()
    }
    for row in actual:
        sorted_delays = sorted(delays[row[:2]])
        n = row.num_reactions
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert (
                abs(sorted_delays.index(estimate) + 1 - quantile * n) <= 0.005 * n + 1
            )


def test_approx_heavy_casts_finds_heavy_hitters_within_error_bounds(spark, data):
    warehouse_dir, _, reactions = data
    exact_counts = Counter((row["ts"].date(), row["target_hash"]) for row in reactions)
    daily_totals = Counter(row["ts"].date() for row in reactions)
    actual = {
        row[:2]: row
        for row in reports.approx_heavy_casts(spark, warehouse_dir).collect()
    }
    assert {
        key
        for key, count in exact_counts.items()
        if count >= daily_totals[key[0]] / 500
    } <= actual.keys()
    for key, row in actual.items():
        assert row.day_total == daily_totals[row.day]
        assert (
            abs(row.approx_reactions - exact_counts[key])
            <= row.day_total / 1_000
            <= exact_counts[key]
        )
