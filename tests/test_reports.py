"""Test reports on small datasets against hand-computed results."""

from feedlake.operators.runs import Run
from feedlake.queries import feeds, reports
from tests.building import (
    HOUR,
    MINUTE,
    NOON,
    make_action,
    cast,
    make_feature_row,
    record,
    make_response,
    collect_sorted,
)


def tag(hours_after_noon):
    return Run.at(NOON + hours_after_noon * HOUR).tag


def test_coverage_audit_handles_retries_overlapping_runs_and_missed_hours(
    spark, warehouse_of
):
    attempts = [(45, 3), (45, 4), (60, 5)]
    warehouse = warehouse_of(
        job_runs=[
            (
                n,
                NOON + scheduled_minutes * MINUTE,
                NOON + start_hours * HOUR,
                "manual",
                1,
            )
            for n, (scheduled_minutes, start_hours) in enumerate(attempts)
        ],
        casts=[
            *[cast("seen twice")] * 2,
            cast("just too late", received_at=NOON + 4 * HOUR),
            cast("seen thrice", NOON + HOUR),
            cast("seen once", NOON + HOUR, received_at=NOON + 4 * HOUR),
            cast("missed", NOON + 3 * HOUR),
        ],
    )
    assert collect_sorted(reports.run_coverage_audit(spark, warehouse.root)) == [
        (NOON, 2, 1, 2, 1, 1),
        (NOON + HOUR, 2, 2, 3, 0, 2),
        (NOON + 3 * HOUR, 1, 0, 0, 1, 0),
    ]


def test_threshold_crossing_requires_counter_increment(spark, warehouse_of):
    warehouse = warehouse_of(
        channels=[("sky", "u")],
        casts=[cast(f"h{n}", NOON + n * HOUR, parent_url="u") for n in (0, 0, 1, 4)],
        feature_rows=[
            make_feature_row(n, "x", tag(2), category="4.0") for n in range(2)
        ],
        scheduled_actions=[
            make_action(1, "sky", count=98),
            make_action(2, "sky", 4, count=97),
            make_action(3, "sky", count=97),
            make_action(4, "sky", count=96),
            make_action(5, None, 4, count=500),
            make_action(6, "sea", count=500),
            make_action(7, "sky", 4, count=None),
        ],
    )
    assert collect_sorted(
        reports.action_threshold_crossings(spark, warehouse.root)
    ) == [
        (1, tag(0), 100),
        (2, tag(2), 100),
        (3, tag(4), 100),
        (4, None, None),
        (5, tag(2), 501),
        (6, None, None),
        (7, None, None),
    ]


def test_spike_baseline_covers_exactly_the_preceding_24_hours(spark, warehouse_of):
    counts_by_hour = {0: 20, 2: 5, 24: 6, 26: 4}
    casts = [
        cast(f"{hours}-{n}", NOON + hours * HOUR, parent_url="u")
        for hours, count in counts_by_hour.items()
        for n in range(count)
    ]
    warehouse = warehouse_of(channels=[("sky", "u")], casts=casts * 2)
    assert [
        row[1:]
        for row in collect_sorted(
            reports.channel_activity_spikes(spark, warehouse.root)
        )
    ] == [
        (NOON, 20, 0, None, True),
        (NOON + 2 * HOUR, 5, 20, 3.0, True),
        (NOON + 24 * HOUR, 6, 25, 72 / 25, False),
        (NOON + 26 * HOUR, 4, 11, 48 / 11, False),
    ]


def test_reverting_to_previous_username_creates_new_version(spark, warehouse_of):
    def make_author_record(username):
        return record(None, author=record()["author"] | {"username": username})

    warehouse = warehouse_of(
        feed_responses=[
            make_response(1, [make_author_record("ann")], "model", tag(0)),
            make_response(2, [make_author_record("outranked")], "native", tag(0)),
            make_response(
                3,
                [make_author_record("overwritten"), make_author_record("ann")],
                tag=tag(5),
            ),
            make_response(4, [make_author_record(None)], tag=tag(6)),
            make_response(5, [make_author_record(None)], tag=tag(7)),
            make_response(6, [make_author_record("ann")], tag=tag(8)),
        ]
    )
    assert collect_sorted(feeds.author_identity_history(spark, warehouse.root)) == [
        (7, tag(0), tag(6), "ann", None, 2),
        (7, tag(6), tag(8), None, None, 2),
        (7, tag(8), None, "ann", None, 1),
    ]


def test_trending_streak_spans_midnight_and_ends_at_missing_hour(spark, warehouse_of):
    responses = [
        make_response(n, [record("a", likes=n)], tag=tag(n))
        for n in (9, 11, 12, 13, 15)
    ]
    overlapping_response = make_response(
        99, [record("a"), record("b", likes=None)], "graph", tag(12)
    )
    warehouse = warehouse_of(feed_responses=[*responses, overlapping_response])
    assert collect_sorted(feeds.trending_lifespan(spark, warehouse.root)) == [
        ("a", tag(9), tag(15), 5, 2, 3, 15),
        ("b", tag(12), tag(12), 1, 1, 1, None),
    ]
