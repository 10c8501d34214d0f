"""Uniqueness and referential integrity reports for the join keys of the three feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit, lower, trim

from stridesieve.schemas import CUSTOMERS


def find_key_conflicts(customers: DataFrame) -> DataFrame:
    """Find non-unique emails and serial numbers, which would cause join fan-out during curation.

    ``distinct_records`` is 1 for exact duplicates. ``partners`` counts the distinct serial numbers
    for an email, or the distinct emails for a serial number.
    """
    record_counts = customers.groupBy(*CUSTOMERS.columns).count()
    unpivoted = record_counts.selectExpr(
        "count",
        "stack(2, 'email', email, serial_number, 'serial_number', serial_number, email) "
        "AS (key_kind, key_value, partner)",
    )
    return (
        unpivoted.filter("key_value IS NOT NULL")
        .groupBy("key_kind", "key_value")
        .agg(
            F.sum("count").alias("row_count"),
            count("*").alias("distinct_records"),
            count_distinct("partner").alias("partners"),
        )
        .filter("row_count > 1")
    )


def find_orphan_keys(
    events: DataFrame, customers: DataFrame, readings: DataFrame
) -> DataFrame:
    """Find users and devices that send data but have no matching customer record.

    ``near_match`` flags keys that would match after trimming and lowercasing.
    """
    join_keys = ["feed", "key_value"]
    users = events.selectExpr("'accelerometer' AS feed", "user_email AS key_value")
    devices = readings.selectExpr(
        "'step_trainer' AS feed", "serial_number AS key_value"
    )
    key_counts = (
        users.union(devices).filter("key_value IS NOT NULL").groupBy(*join_keys).count()
    )
    customer_keys = customers.selectExpr(
        "stack(2, 'accelerometer', email, 'step_trainer', serial_number) AS (feed, key_value)"
    ).distinct()
    normalized_key = lower(trim("key_value")).alias("folded")
    near_match_lookup = customer_keys.select(
        "feed", normalized_key, lit(True).alias("near_match")
    ).distinct()
    orphans = key_counts.join(customer_keys, join_keys, "left_anti").select(
        "*", normalized_key
    )
    return orphans.join(near_match_lookup, ["feed", "folded"], "left").selectExpr(
        *join_keys, "count AS row_count", "near_match IS NOT NULL AS near_match"
    )
