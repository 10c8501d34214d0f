"""Timestamp, date and calendar period helpers, all independent of the session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    date_from_unix_date,
    expr,
    floor,
    lit,
    pmod,
    regexp_extract,
    substring,
    timestamp_seconds,
    to_utc_timestamp,
    trim,
    trunc,
    unix_micros,
    unix_seconds,
    when,
)

MINUTE = 60
HOUR = 3_600
DAY = 86_400
MICROS = 1_000_000

# The first and last second of the years 1 to 9999.
MIN_EPOCH = -62_135_596_800
MAX_EPOCH = 253_402_300_799

_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_DATETIME = rf"\A *{_DATE}[T ]\d\d:\d\d:\d\d"
_FRACTION = r"(?:\.\d{1,6})?"
_PLAIN_DATETIME = rf"{_DATETIME}\z"
_WITHOUT_ZONE = rf"{_DATETIME}{_FRACTION} *\z"
_WITH_ZONE = rf"{_DATETIME}{_FRACTION}(?:Z|[+-]\d\d:\d\d) *\z"


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def date_to_epoch(day: date) -> int:
    """Return the epoch seconds at the start of a UTC day."""
    return (day - date(1970, 1, 1)).days * DAY


def is_valid_epoch(epoch: Column | str) -> Column:
    """Return whether epoch seconds fall in years 1 to 9999. Other values are treated as missing."""
    return _to_column(epoch).between(MIN_EPOCH, MAX_EPOCH)


def instant(epoch: Column | str) -> Column:
    """Convert epoch seconds to a timestamp, or null if they are out of range."""
    epoch = _to_column(epoch)
    return when(is_valid_epoch(epoch), timestamp_seconds(epoch))


def to_exact_epoch(timestamp: Column | str) -> Column:
    """Convert a timestamp to epoch seconds, or null if it has fractional seconds."""
    return when(unix_micros(timestamp) % MICROS == 0, unix_seconds(timestamp))


def lacks_zone(text: Column | str) -> Column:
    """Return whether a string matches the device timestamp format without a time zone suffix."""
    return _to_column(text).rlike(_WITHOUT_ZONE)


def parse_device_timestamp(text: Column | str, zone: str) -> Column:
    """Parse an ISO timestamp string, using ``zone`` unless it has its own time zone suffix.

    Other formats and invalid dates return null. At daylight saving transitions, an ambiguous time
    resolves to the earlier instant and a nonexistent time uses the offset before the transition.
    """
    text = _to_column(text)
    # Fast path: most values have no fractional seconds or zone, so skip costly per-row zone parsing.
    local_since_epoch = text.try_cast("timestamp_ntz") - expr(
        "TIMESTAMP_NTZ '1970-01-01'"
    )
    fast_path_ts = to_utc_timestamp(
        timestamp_seconds(local_since_epoch.cast("long")), zone
    )
    return (
        when(text.rlike(_PLAIN_DATETIME), fast_path_ts)
        .when(
            lacks_zone(text), concat(trim(text), lit(f" {zone}")).try_cast("timestamp")
        )
        .when(text.rlike(_WITH_ZONE), text.try_cast("timestamp"))
    )


def parse_date_prefix(text: Column | str) -> Column:
    """Parse the leading yyyy-MM-dd date of a string, or return null if there is none."""
    return regexp_extract(text, rf"\A *({_DATE})(?:[ T]|\z)", 1).try_cast("date")


def floor_to(value: Column | str, width: int) -> Column:
    """Round an integer down to the nearest multiple of ``width``."""
    value = _to_column(value)
    return value - pmod(value, width)


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / DAY).cast("int"))


def utc_period(timestamp: Column | str, unit: str = "month") -> Column:
    """Truncate a timestamp to the start date of its UTC day, week, month, quarter or year."""
    if unit not in ("day", "week", "month", "quarter", "year"):
        raise ValueError(f"unknown calendar unit {unit!r}")
    day = utc_day(timestamp)
    return day if unit == "day" else trunc(day, unit)


def month_label(timestamp: Column | str) -> Column:
    """Format the UTC month of a timestamp as yyyy-MM."""
    return substring(utc_day(timestamp).cast("string"), 1, 7)


def arrival_delay(timestamp: Column | str) -> Column:
    """Return the delay from a row's event time to its ``received_epoch``, in fractional seconds."""
    return (unix_micros(instant("received_epoch")) - unix_micros(timestamp)) / MICROS
