"""Summaries of the phone signal. Inputs are valid events: one row per user and second."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    lit,
    stddev_pop,
    timestamp_seconds,
)

from stridesieve.functions.rules import magnitude
from stridesieve.functions.times import MINUTE, floor_to
from stridesieve.operators.timeline import with_rolling_aggregates, sessionize

SESSION_GAP_SECONDS = 300


def minute_start() -> Column:
    """Return ``event_epoch`` as a timestamp truncated to the UTC minute."""
    return timestamp_seconds(floor_to("event_epoch", MINUTE)).alias("minute_start")


def with_session_bounds(sessions_df: DataFrame, *columns: str) -> DataFrame:
    """Select each session's user, ``start_ts`` and ``end_ts``, plus the given columns."""
    start = timestamp_seconds("first_epoch")
    end = timestamp_seconds("last_epoch")
    return sessions_df.select(
        "user_email", start.alias("start_ts"), end.alias("end_ts"), *columns
    )


def sessions(valid_df: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Sessionize each user's events and compute the event count, mean and peak magnitude.

    A gap of at least ``gap_seconds`` ends a session.
    """
    metrics_df = valid_df.withColumns(
        {"event_count": lit(1), "total": magnitude(), "peak": magnitude()}
    )
    totals_df = sessionize(
        metrics_df,
        "user_email",
        "event_epoch",
        gap_seconds,
        F.sum("event_count").alias("event_count"),
        F.sum("total").alias("total"),
        F.max("peak").alias("peak"),
    )
    stats_df = totals_df.withColumns(
        {"mean_magnitude": expr("total / event_count"), "peak_magnitude": col("peak")}
    )
    return with_session_bounds(
        stats_df, "event_count", "mean_magnitude", "peak_magnitude"
    )


def compute_rolling_motion(
    valid_df: DataFrame, window_seconds: int = MINUTE
) -> DataFrame:
    """Compute the count, mean and peak magnitude over a trailing window ending at each event."""
    rolling_df = with_rolling_aggregates(
        valid_df.select("user_email", "event_epoch", magnitude().alias("magnitude")),
        ["user_email"],
        "event_epoch",
        (window_seconds - 1, 0),
        event_count=count("*"),
        mean_magnitude=avg("magnitude"),
        peak_magnitude=F.max("magnitude"),
    )
    event_ts = timestamp_seconds("event_epoch").alias("event_ts")
    return rolling_df.select(
        "user_email", event_ts, "event_count", "mean_magnitude", "peak_magnitude"
    )


def aggregate_motion_by_minute(valid_df: DataFrame, min_events: int = 10) -> DataFrame:
    """Compute magnitude mean and stddev per user and UTC minute with at least ``min_events``."""
    per_minute_df = valid_df.groupBy("user_email", minute_start()).agg(
        count("*").alias("events"),
        avg(magnitude()).alias("mean_magnitude"),
        stddev_pop(magnitude()).alias("sd_magnitude"),
    )
    return per_minute_df.filter(col("events") >= min_events).drop("events")
