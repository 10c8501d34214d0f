"""A curated table partitioned by UTC month, with support for backfilling individual months."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from stridesieve.functions.times import DAY, date_to_epoch, utc_period
from stridesieve.operators.alignment import curate
from stridesieve.schemas import CURATED_SCHEMA
from stridesieve.settings import Settings
from stridesieve.sources.tables import (
    rebalance_for_write,
    read_partitions,
    replace_partitions,
    write_partitioned,
)

MONTH_COLUMN = "month_start"
SORT_COLUMNS = ["serial_number", "event_ts"]


def write_by_month(curated: DataFrame, path: str) -> DataFrame:
    """Overwrite the whole table and return its new contents."""
    return write_partitioned(
        _partition_by_month(curated), path, MONTH_COLUMN, SORT_COLUMNS
    )


def read_by_month(spark: SparkSession, path: str) -> DataFrame:
    """Read all partitions of the table."""
    return read_partitions(
        spark, path, f"{CURATED_SCHEMA}, {MONTH_COLUMN} date", MONTH_COLUMN
    )


def backfill_months(
    events: DataFrame,
    customers: DataFrame,
    readings: DataFrame,
    path: str,
    first_month: date,
    last_month: date,
    settings: Settings,
) -> None:
    """Recompute a range of months from the raw tables and overwrite only those partitions.

    Rows are partitioned by event time, however late they arrived. A month with no remaining rows is
    emptied. The result depends only on the raw tables, so an interrupted backfill is safe to rerun.
    """
    settings.require_event_keys()
    first_index, last_index = (
        month.year * 12 + month.month - 1 for month in (first_month, last_month)
    )
    if first_index > last_index:
        raise ValueError(f"{first_month} lies after {last_month}")
    *months, end = (
        date(index // 12, index % 12 + 1, 1)
        for index in range(first_index, last_index + 2)
    )

    events = events.filter(
        col("event_epoch").between(date_to_epoch(months[0]), date_to_epoch(end) - 1)
    )
    margin = timedelta(days=2 + settings.tolerance_seconds // DAY)
    readings = readings.filter(_date_pushdown_filter(months[0] - margin, end + margin))
    curated = curate(events, customers, readings, settings)
    replace_partitions(
        _partition_by_month(curated), path, MONTH_COLUMN, months, SORT_COLUMNS
    )


def _partition_by_month(curated: DataFrame) -> DataFrame:
    return rebalance_for_write(
        curated.withColumn(MONTH_COLUMN, utc_period("event_ts")), MONTH_COLUMN
    )


def _date_pushdown_filter(start: date, end: date) -> Column:
    """Build a predicate on the unparsed timestamp string that can be pushed down to Parquet.

    ISO dates sort lexicographically. Values with a leading space don't, so they always pass.
    """
    raw_timestamp = col("sensor_reading_time")
    return raw_timestamp.between(
        start.isoformat(), end.isoformat()
    ) | raw_timestamp.startswith(" ")
