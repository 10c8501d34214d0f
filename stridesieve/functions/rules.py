"""Row-level validation rules shared by batch jobs, reports and streaming jobs."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, isnull, when

from stridesieve.functions.times import is_valid_epoch
from stridesieve.schemas import AXES, DISTANCE
from stridesieve.settings import Settings

# Validation outcomes for a phone event, in the order the checks are applied.
VALIDATION_STATUSES = (
    "null_axis",
    "out_of_range",
    "duplicate",
    "no_consent",
    "unclassified",
    "pre_consent",
    "kept",
)


def any_null(columns: Iterable[str]) -> Column:
    """Return whether any of the columns is null. NaN is not treated as null."""
    return reduce(or_, map(isnull, columns))


def axes_in_range(settings: Settings) -> Column:
    """Return true if all axes are in range, false if any is NaN or out of range, else null."""
    return reduce(
        and_, (col(a).between(settings.axis_min, settings.axis_max) for a in AXES)
    )


def axis_rejection_reason(settings: Settings) -> Column:
    """Return ``null_axis``, ``out_of_range``, or null if the event's axes are valid."""
    return when(any_null(AXES), "null_axis").when(
        ~axes_in_range(settings), "out_of_range"
    )


def is_consented() -> Column:
    """Return whether ``event_epoch`` is valid and at or after ``consent_epoch``."""
    epoch = col("event_epoch")
    return is_valid_epoch(epoch) & (epoch >= col("consent_epoch"))


def consent_verdict() -> Column:
    """Return ``no_consent``, ``kept``, ``pre_consent`` or ``unclassified`` (no valid time)."""
    return (
        when(isnull("consent_epoch"), "no_consent")
        .when(is_consented(), "kept")
        .when(is_valid_epoch("event_epoch"), "pre_consent")
        .otherwise("unclassified")
    )


def distance_in_range(settings: Settings) -> Column:
    """Return whether a reading's distance is in the configured range, or null if it is missing."""
    return col(DISTANCE).between(settings.distance_min, settings.distance_max)


def magnitude() -> Column:
    """Return the Euclidean norm of an event's acceleration vector."""
    return expr("sqrt(x * x + y * y + z * z)")
