"""Audit a curated table against current consents or another version of the table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from stridesieve.functions.times import utc_period
from stridesieve.operators.consent import USER_KEY, earliest_consents
from stridesieve.operators.projection import union_all
from stridesieve.operators.skew import lookup_join
from stridesieve.settings import DEFAULTS, Settings


def find_consent_violations(
    curated: DataFrame, customers: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize, per email, any curated rows not covered by the consents in ``customers``.

    ``reason`` is ``no_consent``, or ``pre_consent`` if the rows predate the current consent.
    """
    user_events = curated.selectExpr("email AS user_email", "event_ts")
    joined = lookup_join(
        user_events, earliest_consents(customers, settings), on=USER_KEY, how="left"
    )
    violations = joined.filter(
        "consent_epoch IS NULL OR unix_seconds(event_ts) < consent_epoch"
    )
    reason = expr("if(consent_epoch IS NULL, 'no_consent', 'pre_consent') AS reason")
    return violations.groupBy(col("user_email").alias("email"), reason).agg(
        count("*").alias("row_count"),
        F.min("event_ts").alias("first_ts"),
        F.max("event_ts").alias("last_ts"),
    )


def diff_by_month(old: DataFrame, new: DataFrame) -> DataFrame:
    """Count the curated rows kept, removed and added between two versions, per UTC month.

    Rows are compared on all columns and duplicates are counted, so a row whose axis values change
    counts as both removed and added.
    """
    combined = union_all(
        old.withColumn("is_old", lit(1)), new.withColumn("is_new", lit(1))
    )
    row_counts = combined.groupBy(*old.columns).agg(
        count("is_old").alias("in_old"), count("is_new").alias("in_new")
    )
    return row_counts.groupBy(utc_period("event_ts").alias("month_start")).agg(
        expr("sum(least(in_old, in_new)) AS kept_rows"),
        expr("sum(greatest(in_old - in_new, 0)) AS removed_rows"),
        expr("sum(greatest(in_new - in_old, 0)) AS added_rows"),
    )
