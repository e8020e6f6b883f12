from datetime import datetime

import numpy as np
import pytest
from pyspark.sql.functions import struct, unix_micros

from feedlake.functions import cells, clock, text, vectors
from tests.building import (
    HOUR,
    MINUTE,
    NOON,
    MICROSECOND,
    make_df,
    session_settings,
    make_vector,
)


def evaluate(spark, expression, data_type, values):
    """Evaluate the expression with each value as column `x` and return results in input order."""
    df = make_df(spark, f"x {data_type}", [(value,) for value in values])
    return [row[0] for row in df.select(expression).collect()]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kathmandu"])
def test_windows_start_at_even_hours_in_any_session_time_zone(spark, zone):
    new_york_dst_gap = datetime(2025, 3, 9, 2, 30)
    timestamps = [
        NOON,
        NOON - MICROSECOND,
        NOON + HOUR,
        new_york_dst_gap,
        datetime(1969, 12, 31, 23, 59),
    ]
    with session_settings(spark, {"spark.sql.session.timeZone": zone}):
        tags = evaluate(
            spark, clock.format_window_tag("x"), "timestamp_ntz", timestamps
        )
        hours = evaluate(spark, clock.parse_hour_tag("x"), "string", tags)
        micros = evaluate(
            spark, unix_micros(clock.to_zoned("x")), "timestamp_ntz", timestamps
        )
    days = ["2025-02-01"] * 3 + ["2025-03-09", "1969-12-31"]
    assert tags == [f"{day}-{hour:02d}" for day, hour in zip(days, [12, 10, 12, 2, 22])]
    assert hours == [datetime.strptime(tag, clock.TAG_FORMAT) for tag in tags]
    assert micros == [(ts - clock.EPOCH) // MICROSECOND for ts in timestamps]


def test_row_is_late_from_45_minutes_after_window_end(spark):
    cutoff = NOON + 2 * HOUR + 45 * MINUTE
    is_late = clock.is_late(clock.timestamp_literal(NOON + HOUR), "x")
    assert evaluate(
        spark, is_late, "timestamp_ntz", [cutoff - MICROSECOND, cutoff]
    ) == [False, True]


def test_only_exact_null_marker_becomes_null(spark):
    non_markers = ["<NIL>", "a<nil>", " <nil>", "", "NA", "null", None]
    df = make_df(
        spark, "x string, y string", [(cell, cell) for cell in ["<nil>", *non_markers]]
    )
    restored = cells.restore_nulls(df, ["x"]).collect()
    assert [row.x for row in restored] == [None, *non_markers]
    assert restored[0].y == "<nil>"


def test_parses_integers_from_strings(spark):
    valid_cases = {"3": (3, 3), "03.00": (3, 3), "3.7": (3, None), "-0.5": (0, None)}
    valid_cases["9" * 18] = (10**18 - 1, 10**18 - 1)
    invalid_inputs = [None, "", " 3", "3\n", "3.", ".5", "+3", "1e3", "٣", "9" * 19]
    expected = valid_cases | dict.fromkeys(invalid_inputs, (None, None))
    parsed_struct = struct(cells.parse_truncated_integer("x"), cells.parse_integer("x"))
    assert evaluate(spark, parsed_struct, "string", expected) == list(expected.values())


def test_tokens_are_unicode_alphanumeric_sequences(spark):
    texts = ["It's 4U², ÉTÉ", "e\u0301te_の、그", "🙂", None]
    expected = [["it", "s", "4u", "été"], ["e", "te", "の", "그"], [], []]
    assert evaluate(spark, text.tokens("x"), "string", texts) == expected


def test_vector_validation(spark):
    nan, infinity = float("nan"), float("inf")
    non_finite_vectors = [
        make_vector(1, value) for value in (None, nan, infinity, -infinity)
    ]
    invalid_vectors = [
        None,
        [],
        [1.0] * 15,
        [1.0] * 17,
        make_vector(-0.0),
        *non_finite_vectors,
    ]
    actual = evaluate(
        spark,
        vectors.is_valid_vector("x"),
        "array<float>",
        [make_vector(-1e-40), *invalid_vectors],
    )
    assert actual == [True] + [False] * len(invalid_vectors)


def test_nearest_centroid_ignores_magnitude_and_picks_first_on_tie(spark):
    centroids = np.array(
        [make_vector(0, 0, 1), make_vector(0.3, 0.7), make_vector(0.9, 2.1)]
    )
    nearest = vectors.nearest_by_cosine("x", np.array([5, 6, 7]), centroids)
    actual = evaluate(
        spark,
        nearest,
        "array<float>",
        [None, make_vector(1, 2), make_vector(2, 4), None],
    )
    assert actual[0] is actual[3] is None
    assert actual[1] == actual[2] == (6, pytest.approx(1.7 / (5 * 0.58) ** 0.5))
