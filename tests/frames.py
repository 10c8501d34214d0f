"""Helpers for building small test DataFrames. All test users, devices and secrets are synthetic."""

from __future__ import annotations

import io
import itertools
from collections.abc import Iterator, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timedelta
from pathlib import Path
from unittest import mock

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from stridesieve.schemas import TABLE_SCHEMAS

ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
}

NAN = float("nan")

# 2025-03-01 00:00:00 UTC.
BASE_EPOCH = 1_740_787_200


def make_arrow_table(ddl: str, rows: Sequence[tuple | dict]) -> pa.Table:
    """Build an Arrow table from dicts or tuples. Missing keys and trailing values become null."""
    schema = pa.schema(
        (name, ARROW_TYPES[dtype]) for name, dtype in map(str.split, ddl.split(","))
    )
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_df(spark: SparkSession, ddl: str, rows: Sequence[tuple | dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(TABLE_SCHEMAS.get(ddl, ddl), rows))


def events(spark: SparkSession, *rows: tuple) -> DataFrame:
    """Build an accelerometer DataFrame from (user, epoch, x, y, z[, arrival time]) tuples."""
    return make_df(spark, "accelerometer", rows)


def readings(spark: SparkSession, *rows: tuple) -> DataFrame:
    """Build a step trainer DataFrame from (time, serial number, distance[, arrival time]) tuples.

    The time may be epoch seconds or a timestamp string.
    """
    formatted_rows = [
        (t if t is None or isinstance(t, str) else format_device_time(t), *rest)
        for t, *rest in rows
    ]
    return make_df(spark, "step_trainer", formatted_rows)


def record(email, consent=0, serial="S1", **extra_fields) -> dict:
    """Build a customer or customer update record."""
    fields = {
        "email": email,
        "share_with_research_as_of_date": consent,
        "serial_number": serial,
    }
    return fields | extra_fields


def customers(spark: SparkSession, *records: dict) -> DataFrame:
    return make_df(spark, "customers", records)


def format_device_time(epoch: float, offset_minutes: int = 660) -> str:
    """Format epoch seconds as an ISO 8601 string in the device's local time."""
    return (
        datetime(1970, 1, 1) + timedelta(seconds=epoch, minutes=offset_minutes)
    ).isoformat()


def to_micros(epoch: float) -> int:
    return int(epoch * 1_000_000)


def get_physical_plan(rows: DataFrame) -> str:
    """Return the physical plan as a string."""
    with redirect_stdout(io.StringIO()) as output:
        rows.explain()
    return output.getvalue()


def get_parquet_mtimes(directory: Path) -> dict[Path, int]:
    """Return the modification time of each Parquet file under a directory."""
    return {file: file.stat().st_mtime_ns for file in directory.rglob("*.parquet")}


class SimulatedCrash(Exception):
    """Raised to simulate a job crash."""


@contextmanager
def stopping_at(owner: object, name: str, after_calls: int = 0) -> Iterator[None]:
    """Patch a function to fail after ``after_calls`` calls and assert the block raises that error."""
    original = getattr(owner, name)
    call_counter = itertools.count()

    def call_or_raise(*args, **kwargs):
        if next(call_counter) >= after_calls:
            raise SimulatedCrash("stopped on purpose")
        return original(*args, **kwargs)

    with mock.patch.object(owner, name, call_or_raise):
        with pytest.raises(Exception, match="stopped on purpose"):
            yield


@contextmanager
def configured(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)
