"""Input readers shared by the query modules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stridesieve.operators.validation import valid_events
from stridesieve.sources.tables import read_tables


def read_phone_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read phone events and customers."""
    return read_tables(spark, data_dir, "accelerometer", "customers")


def read_sensor_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read phone events, customers and device readings."""
    return read_tables(spark, data_dir, "accelerometer", "customers", "step_trainer")


def read_customer_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read exported customer records and their updates."""
    return read_tables(spark, data_dir, "customers", "customer_updates")


def read_valid_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated events that pass validation."""
    return valid_events(*read_phone_tables(spark, data_dir))
