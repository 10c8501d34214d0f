"""Data exports by consent purpose, and masked exports for researchers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, timestamp_seconds, year

from stridesieve.functions.pseudonyms import pseudonymize
from stridesieve.functions.rules import is_consented
from stridesieve.functions.times import parse_date_prefix
from stridesieve.operators.alignment import (
    match_readings,
    join_validated_events_to_owners,
)
from stridesieve.operators.consent import USER_KEY, select_by_user_email
from stridesieve.operators.projection import expand_duplicates
from stridesieve.operators.skew import lookup_join
from stridesieve.operators.validation import filter_valid_axes
from stridesieve.schemas import AXES, CONSENT_COLUMNS, DISTANCE
from stridesieve.settings import DEFAULTS, Settings
from stridesieve.sources.tables import store, write_partitioned


def export_by_purpose(
    events: DataFrame, customers: DataFrame, path: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write consented events partitioned by consent purpose, and return all exported rows.

    Each purpose has its own consent time, and consent to one does not imply consent to another.
    """
    consents = select_by_user_email(
        customers,
        *(col(column).alias(purpose) for purpose, column in CONSENT_COLUMNS.items()),
    )
    earliest_consents = consents.groupBy(*USER_KEY).agg(
        *(F.min(name).alias(name) for name in CONSENT_COLUMNS)
    )
    joined = lookup_join(
        filter_valid_axes(events, settings), earliest_consents, on=USER_KEY
    )
    per_purpose = joined.unpivot(
        [*USER_KEY, "event_epoch", *AXES],
        list(CONSENT_COLUMNS),
        "consent_purpose",
        "consent_epoch",
    )
    consented = per_purpose.filter(is_consented()).selectExpr(
        "consent_purpose",
        *USER_KEY,
        "timestamp_seconds(event_epoch) AS event_ts",
        *AXES,
    )
    return write_partitioned(consented, path, "consent_purpose")


def export_masked(
    events: DataFrame,
    customers: DataFrame,
    readings: DataFrame,
    path: str,
    secret: str,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write curated rows with pseudonymized subject and device IDs, no name and only the birth year.

    Customer records are masked before the join with events, so each ID is computed only once.
    """
    owners = select_by_user_email(
        customers,
        "serial_number",
        pseudonymize(col("user_email"), "subject", secret).alias("subject_id"),
        pseudonymize(col("serial_number"), "device", secret).alias("device_id"),
        year(parse_date_prefix("birth_day")).alias("birth_year"),
    )
    joined = join_validated_events_to_owners(events, customers, owners, settings)
    event_ts = timestamp_seconds("event_epoch").alias("event_ts")
    masked = expand_duplicates(match_readings(joined, readings, settings)).select(
        "subject_id", "device_id", "birth_year", event_ts, *AXES, DISTANCE
    )
    return store(masked, path)
