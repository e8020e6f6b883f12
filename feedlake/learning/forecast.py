"""Forecast each channel's cast count per time window for the next day.

A forecast is the typical volume of all channels at that time of day, times the channel's share.
Both are robust to bursts: the typical volume is a median over days, windows above it are scaled
down to it, and each channel's daily count is capped at roughly twice its daily median.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count_distinct,
    get,
    inline,
    least,
    lit,
    sort_array,
    struct,
    to_date,
)

from feedlake.functions.clock import (
    HOUR,
    WINDOW_HOURS,
    timestamp_literal,
    floor_to_window,
)
from feedlake.operators.channels import channel_activity
from feedlake.sources.scratch import materialize

_DAY = timedelta(days=1)
# Added to the daily cap so that a channel with a median of zero keeps its occasional casts.
_BURST_THRESHOLD = 3


def forecast_day(casts: DataFrame, channels: DataFrame, day: datetime) -> DataFrame:
    """Return `actual` and `forecast` counts per window of `day` for previously active channels."""
    casts_to_date = casts.filter(col("ts") < timestamp_literal(day + _DAY))
    counts = channel_activity(
        casts_to_date, channels, floor_to_window("ts").alias("window_start")
    )
    counts = materialize(counts, "channel-windows")
    history = counts.filter(col("window_start") < timestamp_literal(day))
    num_days = history.select(count_distinct(to_date("window_start"))).first()[0]

    volumes = _compute_window_volumes(history, num_days)
    levels = materialize(
        _compute_channel_levels(history, volumes, num_days), "channel-levels"
    )
    total_level = levels.agg(F.sum("level")).first()[0] or 1
    median_by_hour = dict(
        volumes.select(F.hour("window_start"), "typical").distinct().collect()
    )
    windows = (
        struct(
            timestamp_literal(day + hour * HOUR).alias("window_start"),
            (col("level") * (median_by_hour.get(hour, 0) / total_level)).alias(
                "forecast"
            ),
        )
        for hour in range(0, 24, WINDOW_HOURS)
    )
    forecasts = levels.select("channel", inline(array(*windows)))
    return forecasts.join(counts, ["channel", "window_start"], "left").select(
        "channel",
        "window_start",
        coalesce("num_casts", lit(0)).alias("actual"),
        "forecast",
    )


def _compute_window_volumes(history: DataFrame, num_days: int) -> DataFrame:
    """Return each window's `total` across channels and its time-of-day median (`typical`)."""
    totals = history.groupBy("window_start").agg(F.sum("num_casts").alias("total"))
    hour_window = Window.partitionBy(F.hour("window_start"))
    return totals.withColumn(
        "typical", _zero_filled_median("total", hour_window, num_days)
    )


def _compute_channel_levels(
    history: DataFrame, volumes: DataFrame, num_days: int
) -> DataFrame:
    """Return each channel's `level`: its total cast count after capping bursts."""
    scaled_count = col("num_casts") * least(lit(1), col("typical") / col("total"))
    by_day = history.join(volumes, "window_start").groupBy(
        "channel", to_date("window_start")
    )
    daily = by_day.agg(F.sum(scaled_count).alias("casts"))
    daily_cap = (
        2 * _zero_filled_median("casts", Window.partitionBy("channel"), num_days)
        + _BURST_THRESHOLD
    )
    capped = daily.withColumn("casts", least("casts", daily_cap))
    return capped.groupBy("channel").agg(F.sum("casts").alias("level"))


def _zero_filled_median(value_col: str, window: WindowSpec, num_days: int) -> Column:
    """Return the median over `num_days`, given one row per day and counting missing days as 0."""
    descending = sort_array(collect_list(value_col).over(window), asc=False)
    middle = (
        coalesce(get(descending, n), lit(0))
        for n in ((num_days - 1) // 2, num_days // 2)
    )
    return sum(middle) / 2
