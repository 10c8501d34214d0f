"""Aggregations and gap filling for the step trainer's distance signal."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    isnotnull,
    isnull,
    last,
    stddev_pop,
    timestamp_seconds,
    when,
)

from stridesieve.analytics.motion import minute_start
from stridesieve.functions.rules import distance_in_range
from stridesieve.functions.times import utc_day
from stridesieve.operators.medians import with_median
from stridesieve.operators.skew import lookup_join
from stridesieve.operators.timeline import (
    with_rolling_aggregates,
    join_nearest_neighbours,
)
from stridesieve.operators.validation import select_timestamped_readings
from stridesieve.schemas import DISTANCE
from stridesieve.settings import DEFAULTS, Settings
from stridesieve.sources.scratch import materialize

SERIES_KEY = ["email", "serial_number"]


def compute_minute_features(points_df: DataFrame) -> DataFrame:
    """Aggregate the phone and device signals per user, device and UTC minute."""
    return points_df.groupBy(*SERIES_KEY, minute_start()).agg(
        count("*").alias("point_count"),
        avg("magnitude").alias("mean_magnitude"),
        stddev_pop("magnitude").alias("sd_magnitude"),
        F.max("magnitude").alias("peak_magnitude"),
        avg(DISTANCE).alias("mean_distance"),
        (F.max(DISTANCE) - F.min(DISTANCE)).alias("distance_range"),
    )


def compute_baselines(valid_df: DataFrame) -> DataFrame:
    """Compute exact median distance (``baseline``) and MAD (``swing``) per device."""
    device_key = ["serial_number"]
    histogram_df = with_median(
        valid_df.groupBy(*device_key, DISTANCE).count(),
        device_key,
        DISTANCE,
        "baseline",
    )
    deviations_df = histogram_df.withColumn(
        "deviation", F.abs(col(DISTANCE) - col("baseline"))
    )
    return (
        with_median(deviations_df, device_key, "deviation", "swing")
        .groupBy(*device_key)
        .agg(
            F.sum("count").alias("reading_count"),
            F.max("baseline").alias("baseline"),
            F.max("swing").alias("swing"),
        )
    )


def count_daily_steps(
    points_df: DataFrame, min_rise: int = 5, max_seconds: int = 2
) -> DataFrame:
    """Count steps per user, device and UTC day.

    The threshold is the series' median distance plus ``min_rise``. A step is a rising edge: a point
    above the threshold whose previous point, within ``max_seconds``, is at or below it.
    """
    points_df = materialize(
        points_df.select(*SERIES_KEY, "event_epoch", DISTANCE), "points"
    )
    histogram_df = with_median(
        points_df.groupBy(*SERIES_KEY, DISTANCE).count(), SERIES_KEY, DISTANCE, "median"
    )
    thresholds_df = histogram_df.groupBy(*SERIES_KEY).agg(
        (F.max("median") + min_rise).alias("raised_above")
    )
    lagged_df = with_rolling_aggregates(
        points_df, SERIES_KEY, "event_epoch", (max_seconds, 1), previous=last(DISTANCE)
    )
    day = utc_day(timestamp_seconds("event_epoch")).alias("event_day")
    return (
        lookup_join(lagged_df, thresholds_df, on=SERIES_KEY, census=points_df)
        .groupBy(*SERIES_KEY, day)
        .agg(
            expr("count(*) AS point_count"),
            expr(
                f"count_if({DISTANCE} > raised_above AND previous <= raised_above) AS step_count"
            ),
        )
    )


def interpolate_gaps(
    readings_df: DataFrame, settings: Settings = DEFAULTS, tolerance_seconds: int = 10
) -> DataFrame:
    """Linearly interpolate the distance at each timestamp where a device sent no valid value.

    ``filled_distance`` is null unless both sides have a valid reading within ``tolerance_seconds``.
    """
    valid_distance = when(distance_in_range(settings), col(DISTANCE))
    by_timestamp = select_timestamped_readings(readings_df, settings).groupBy(
        "serial_number", "sensor_ts"
    )
    by_timestamp = by_timestamp.agg(F.min(valid_distance).alias(DISTANCE))
    gaps_df = by_timestamp.filter(isnull(DISTANCE))
    valid_df = by_timestamp.filter(isnotnull(DISTANCE))
    neighbours_df = join_nearest_neighbours(
        gaps_df, valid_df, "serial_number", "sensor_ts", DISTANCE, tolerance_seconds
    )
    return neighbours_df.selectExpr(
        "serial_number",
        "sensor_ts",
        "before.value + (after.value - before.value) * before.gap / (before.gap + after.gap) "
        "AS filled_distance",
    )
