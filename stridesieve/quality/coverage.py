"""Coverage reports on events and readings left unmatched by the exact-timestamp join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, try_divide

from stridesieve.functions.times import utc_period
from stridesieve.operators.alignment import (
    MATCH_KEY,
    get_device_events,
    readings_by_second,
)
from stridesieve.operators.consent import select_by_user_email
from stridesieve.operators.projection import union_all
from stridesieve.operators.skew import lookup_join
from stridesieve.operators.validation import select_timestamped_readings, valid_events
from stridesieve.settings import DEFAULTS, Settings
from stridesieve.sources.scratch import materialize


def find_unmatched_events(
    events: DataFrame,
    customers: DataFrame,
    readings: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return valid events with no matching reading from any of the user's devices.

    ``cause`` is ``no_device`` if the user has no device, ``silent_device`` if their devices never
    sent a reading, or ``no_reading`` if a device sent readings but none at that timestamp.
    """
    active_devices = readings.selectExpr("serial_number", "true AS heard").distinct()
    user_devices = select_by_user_email(customers, "serial_number").distinct()
    user_devices = lookup_join(
        user_devices, active_devices, on=["serial_number"], how="left", census=customers
    )
    device_events = valid_events(
        events, customers, materialize(user_devices, "links"), settings=settings
    )

    reading_keys = readings_by_second(readings, settings).selectExpr(
        *MATCH_KEY, "true AS matched"
    )
    cause = expr("""CASE WHEN count(matched) > 0 THEN NULL
                WHEN count(heard) > 0 THEN 'no_reading'
                WHEN count(serial_number) > 0 THEN 'silent_device'
                ELSE 'no_device' END AS cause""")
    joined = device_events.join(reading_keys.distinct(), MATCH_KEY, "left")
    unmatched = (
        joined.groupBy("user_email", "event_epoch")
        .agg(cause)
        .filter("cause IS NOT NULL")
    )
    return unmatched.selectExpr(
        "user_email", "timestamp_seconds(event_epoch) AS event_ts", "cause"
    )


def compute_monthly_coverage(
    events: DataFrame,
    customers: DataFrame,
    readings: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Count distinct timestamps with a valid event, a reading, and both, per device and UTC month."""
    event_times = get_device_events(events, customers, settings).selectExpr(
        "serial_number",
        "timestamp_seconds(event_epoch) AS instant",
        "true AS has_event",
    )
    reading_times = select_timestamped_readings(readings, settings).selectExpr(
        "serial_number", "sensor_ts AS instant", "true AS has_reading"
    )
    timestamp_flags = (
        union_all(event_times, reading_times)
        .groupBy("serial_number", "instant")
        .agg(
            F.max("has_event").alias("has_event"),
            F.max("has_reading").alias("has_reading"),
        )
    )
    monthly_counts = timestamp_flags.groupBy(
        "serial_number", utc_period("instant").alias("month_start")
    ).agg(
        expr("count(has_event) AS event_instants"),
        expr("count(has_reading) AS reading_instants"),
        expr("count_if(has_event AND has_reading) AS matched_instants"),
    )
    return monthly_counts.withColumn(
        "coverage", try_divide("matched_instants", "event_instants")
    )
