"""Date and timestamp parsing for the three feeds.

Source columns are preserved, and malformed strings parse to null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from stridesieve.functions.times import (
    parse_device_timestamp,
    instant,
    parse_date_prefix,
)
from stridesieve.operators.projection import with_column_no_pushdown
from stridesieve.schemas import ACCELEROMETER
from stridesieve.settings import DEFAULTS, Settings


def normalize_customers(
    customers: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add the birthday as a date, and the registration, update and consent times as timestamps."""
    return customers.withColumns(
        {
            "birth_day_date": parse_date_prefix("birth_day"),
            "registration_ts": instant("registration_date"),
            "last_update_ts": instant("last_update_date"),
            "consent_ts": instant(settings.consent_column),
        }
    )


def normalize_events(events: DataFrame) -> DataFrame:
    """Select the five source columns of each phone event and add the ``event_ts`` timestamp."""
    return events.select(
        *ACCELEROMETER.columns, instant("event_epoch").alias("event_ts")
    )


def normalize_readings(readings: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Parse the device's time string into ``sensor_ts``, unless that column already exists."""
    if "sensor_ts" in readings.columns:
        return readings
    sensor_ts = parse_device_timestamp("sensor_reading_time", settings.device_zone)
    return with_column_no_pushdown(readings, "sensor_ts", sensor_ts)
