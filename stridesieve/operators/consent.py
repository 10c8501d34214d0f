"""Time-based consent filtering: release only events recorded at or after the user's consent."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnotnull, lit, row_number

from stridesieve.functions.rules import consent_verdict, is_consented
from stridesieve.operators.projection import count_duplicates
from stridesieve.operators.skew import DeferredDedup, to_dataframe, lookup_join
from stridesieve.settings import DEFAULTS, Settings

USER_KEY = ["user_email"]


def select_by_user_email(customers: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the join key ``user_email`` and ``columns`` from records with a non-null email."""
    with_email = customers.filter("email IS NOT NULL").withColumnRenamed(
        "email", "user_email"
    )
    return with_email.select("user_email", *columns)


def count_records_by_consent(
    customers: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count customer records by ``user_email`` and ``consent_epoch``, including null consent.

    The count, ``pairings``, is also the number of event-record pairs that each joined row represents.
    """
    consents = select_by_user_email(
        customers, col(settings.consent_column).alias("consent_epoch")
    )
    return count_duplicates(consents, "pairings")


def earliest_consents(customers: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the earliest ``consent_epoch`` for each ``user_email`` that has consented."""
    consents = select_by_user_email(customers, settings.consent_column).filter(
        isnotnull(settings.consent_column)
    )
    return consents.groupBy(*USER_KEY).agg(
        F.min(settings.consent_column).alias("consent_epoch")
    )


def release(
    events: DataFrame | DeferredDedup,
    consents: DataFrame,
    *details: DataFrame,
    settings: Settings = DEFAULTS,
    broadcast: bool = True,
    known_hot: Sequence[DataFrame | None] = (),
) -> DataFrame:
    """Return each event once per row of ``consents`` that covers it.

    The consent filter is skipped if enforcement is disabled. ``details`` are additional lookup
    tables keyed by ``user_email``, joined in the same pass over the events.
    """
    if not settings.enforce_consent:
        return lookup_join(
            events, *details, on=USER_KEY, broadcast=broadcast, known_hot=known_hot
        )
    joined = lookup_join(
        events,
        consents,
        *details,
        on=USER_KEY,
        broadcast=broadcast,
        known_hot=known_hot,
    )
    return joined.filter(is_consented()).drop("consent_epoch")


def release_with_pairing_counts(
    events: DataFrame | DeferredDedup,
    customers: DataFrame,
    *details: DataFrame,
    settings: Settings = DEFAULTS,
    broadcast: bool = True,
) -> DataFrame:
    """Apply :func:`release` for all customer records; each row represents ``pairings`` duplicates."""
    consents = count_records_by_consent(customers, settings)
    released = release(
        events, consents, *details, settings=settings, broadcast=broadcast
    )
    return (
        released
        if settings.enforce_consent
        else released.withColumn("pairings", lit(1))
    )


def add_consent_verdict(
    events: DataFrame | DeferredDedup,
    customers: DataFrame,
    settings: Settings = DEFAULTS,
    census: DataFrame | None = None,
) -> DataFrame:
    """Fill null ``verdict`` values based on each user's earliest consent."""
    if not settings.enforce_consent:
        return to_dataframe(events).fillna("kept", ["verdict"])
    consents = earliest_consents(customers, settings)
    joined = lookup_join(events, consents, on=USER_KEY, how="left", census=census)
    verdict = coalesce("verdict", consent_verdict())
    return joined.withColumn("verdict", verdict).drop("consent_epoch")


def join_customer_records(
    events: DataFrame | DeferredDedup,
    customers: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Left join events to their user's customer records, pre-aggregated to make counting cheap.

    Records with the same consent time collapse into one row with their count, ``pairings``, and
    their ``consent_verdict``. An unmatched event counts as one pair without consent. ``is_event``
    is true for exactly one row per event, so events can be counted in the same pass.
    """
    unmatched_defaults = {"pairings": 1, "is_event": True}
    if not settings.enforce_consent:
        constants = unmatched_defaults | {"consent_verdict": "kept"}
        return to_dataframe(events).withColumns(
            {name: lit(v) for name, v in constants.items()}
        )
    user_window = Window.partitionBy(*USER_KEY).orderBy("consent_epoch")
    is_event = row_number().over(user_window) == 1
    consents = count_records_by_consent(customers, settings).withColumn(
        "is_event", is_event
    )
    joined = lookup_join(events, consents, on=USER_KEY, how="left")
    return joined.fillna(unmatched_defaults).withColumn(
        "consent_verdict", consent_verdict()
    )


def count_pairings(verdict: str) -> Column:
    """Count pairs from :func:`join_customer_records` with this verdict, as ``<verdict>_rows``."""
    return expr(
        f"sum(if(consent_verdict = '{verdict}', pairings, 0)) AS {verdict}_rows"
    )
