"""Null, range, duplicate and consent checks, each applied to the rows that passed the previous one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, isnull, when

from stridesieve.functions.rules import (
    any_null,
    axes_in_range,
    axis_rejection_reason,
    distance_in_range,
)
from stridesieve.functions.times import is_valid_epoch
from stridesieve.operators.checks import Check, CheckResult, tie_breakers
from stridesieve.operators.consent import (
    count_pairings,
    earliest_consents,
    add_consent_verdict,
    join_customer_records,
    release,
    release_with_pairing_counts,
)
from stridesieve.operators.normalize import normalize_events, normalize_readings
from stridesieve.operators.projection import expand_duplicates
from stridesieve.operators.skew import DeferredDedup, flag_first_per_key
from stridesieve.schemas import ACCELEROMETER, DISTANCE
from stridesieve.settings import DEFAULTS, Settings

READING_KEY = ["sensor_ts", "serial_number"]


def filter_valid_axes(
    events: DataFrame, settings: Settings = DEFAULTS
) -> DeferredDedup:
    """Return the events that pass the null and range checks, with deduplication deferred."""
    valid = events.select(*ACCELEROMETER.columns).filter(axes_in_range(settings))
    return DeferredDedup(
        valid, settings.key_columns, tie_breakers(valid, settings.key_columns)
    )


def build_validated_events(
    events: DataFrame, customers: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the validated table, with one row per unique event and consenting customer record.

    Duplicate customer records therefore produce duplicate events. Use
    :func:`~stridesieve.quality.keys.find_key_conflicts` to detect them before a run.
    """
    consented = release_with_pairing_counts(
        filter_valid_axes(events, settings), customers, settings=settings
    )
    return normalize_events(expand_duplicates(consented, "pairings"))


def valid_events(
    events: DataFrame,
    customers: DataFrame,
    *lookups: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return each validated event exactly once, joined to any ``lookups`` on ``user_email``."""
    timestamped = events.filter(isnotnull("user_email") & is_valid_epoch("event_epoch"))
    consents = earliest_consents(customers, settings)
    return release(
        filter_valid_axes(timestamped, settings), consents, *lookups, settings=settings
    )


def count_event_copies(
    events: DataFrame, settings: Settings = DEFAULTS
) -> DeferredDedup:
    """Return all events with a ``copies`` count and a ``verdict`` for those that fail an axis check.

    Invalid events are deduplicated only against those with the same user and verdict, so an invalid
    duplicate never replaces a valid one.
    """
    events = events.select(*ACCELEROMETER.columns)
    classified = events.withColumn(
        "verdict", axis_rejection_reason(settings)
    ).selectExpr(
        "*", "if(verdict IS NULL, NULL, user_email) AS _failed_user", "1L AS copies"
    )
    keys = settings.key_columns
    order_by = tie_breakers(events, keys)
    return DeferredDedup(
        classified, [*keys, "verdict", "_failed_user"], order_by, counts=["copies"]
    )


def summarize_validation(
    events: DataFrame, customers: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the events rejected by each check in a single pass.

    The consent metrics count (event, customer record) pairs. ``unclassified_rows`` have consent but
    no event time. ``dropped_rows`` is the input row count minus the validated row count, so
    duplicate customer records can make it negative.
    """
    return _build_combined_check(events, customers, settings).report


def write_validated(
    events: DataFrame, customers: DataFrame, path: str, settings: Settings = DEFAULTS
) -> CheckResult:
    """Write the validated table and count rejected rows in the same pass."""
    return _build_combined_check(events, customers, settings).stored(path)


def _build_combined_check(
    events: DataFrame, customers: DataFrame, settings: Settings
) -> Check:
    def select_valid_events(outcomes: DataFrame) -> DataFrame:
        valid = outcomes.filter("verdict IS NULL AND consent_verdict = 'kept'")
        return normalize_events(expand_duplicates(valid, "pairings"))

    return Check(
        _build_validation_outcomes(events, customers, settings),
        select_valid_events,
        _rejection_count_exprs(),
    )


def _build_validation_outcomes(
    events: DataFrame, customers: DataFrame, settings: Settings
) -> DataFrame:
    """Join events to customers, counting ``copies`` once per event and ``pairings`` only if it is valid."""
    joined = join_customer_records(
        count_event_copies(events, settings), customers, settings
    )
    return joined.withColumns(
        {
            "copies": when(col("is_event"), col("copies")),
            "pairings": when(isnull("verdict"), col("pairings")).otherwise(0),
        }
    )


def _rejection_count_exprs() -> list[Column]:
    return [
        expr("sum(copies) AS total_rows"),
        expr("sum(if(verdict = 'null_axis', copies, 0)) AS null_axis_rows"),
        expr("sum(if(verdict = 'out_of_range', copies, 0)) AS out_of_range_rows"),
        expr("sum(if(verdict IS NULL, copies - 1, 0)) AS duplicate_rows"),
        *map(count_pairings, ("no_consent", "pre_consent", "unclassified")),
        expr(
            "sum(copies) - sum(if(consent_verdict = 'kept', pairings, 0)) AS dropped_rows"
        ),
    ]


def classify_events(
    events: DataFrame, customers: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return every input row once with its ``verdict``: the first check it fails, or ``kept``."""
    axis_checked = events.select(
        *ACCELEROMETER.columns, axis_rejection_reason(settings).alias("verdict")
    )
    valid = filter_valid_axes(events, settings)
    ranked = flag_first_per_key(valid.rows, valid.keys, valid.order or valid.keys)
    ranked = ranked.withColumn("verdict", when(~col("is_first"), "duplicate")).drop(
        "is_first"
    )
    consent_checked = add_consent_verdict(ranked, customers, settings, census=events)
    return axis_checked.filter("verdict IS NOT NULL").unionByName(consent_checked)


def select_timestamped_readings(
    readings: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Select serial number, timestamp and distance, dropping readings with no device or timestamp."""
    normalized = normalize_readings(
        readings.filter("serial_number IS NOT NULL"), settings
    )
    return normalized.filter("sensor_ts IS NOT NULL").select(
        "serial_number", "sensor_ts", DISTANCE
    )


def clean_readings(readings: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Deduplicate readings by device and timestamp, keeping the minimum in-range distance."""
    in_range = select_timestamped_readings(
        readings.filter(distance_in_range(settings)), settings
    )
    return in_range.groupBy("serial_number", "sensor_ts").agg(
        F.min(DISTANCE).alias(DISTANCE)
    )


def validate_readings(readings: DataFrame, settings: Settings = DEFAULTS) -> Check:
    """Return the clean readings with rejection counts for the null, range and duplicate checks."""
    verdict = (
        when(any_null([*READING_KEY, DISTANCE]), "null")
        .when(~distance_in_range(settings), "out_of_range")
        .otherwise("kept")
    )
    classified = normalize_readings(readings, settings).withColumn("verdict", verdict)
    keys = [expr(f"if(verdict = 'kept', {key}, NULL) AS {key}") for key in READING_KEY]
    aggregated = classified.groupBy(*keys, "verdict").agg(
        F.min(DISTANCE).alias(DISTANCE), count("*").alias("copies")
    )

    def select_valid_readings(outcomes: DataFrame) -> DataFrame:
        return outcomes.filter("verdict = 'kept'").select(
            "serial_number", "sensor_ts", DISTANCE
        )

    metric_exprs = (
        "sum(copies) AS total_rows",
        "sum(if(verdict = 'null', copies, 0)) AS null_rows",
        "sum(if(verdict = 'out_of_range', copies, 0)) AS out_of_range_rows",
        "sum(if(verdict = 'kept', copies - 1, 0)) AS duplicate_rows",
        "sum(copies) - count_if(verdict = 'kept') AS dropped_rows",
    )
    return Check(aggregated, select_valid_readings, list(map(expr, metric_exprs)))
