"""Phone event table that supports additive schema evolution."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    create_map,
    lit,
    transform,
    when,
)
from pyspark.sql.types import StructType

from stridesieve.functions import json_lines
from stridesieve.functions.times import instant
from stridesieve.operators.projection import with_column_no_pushdown
from stridesieve.operators.skew import lookup_join
from stridesieve.schemas import ACCELEROMETER
from stridesieve.sources import folders
from stridesieve.sources.feeds import parse_lines
from stridesieve.sources.scratch import materialize
from stridesieve.sources.tables import read_partitions


@dataclass(frozen=True)
class AddedColumn:
    """A column introduced in a schema version, with the JSON path to its value."""

    version: int
    path: tuple[str, ...]
    column: str
    type: str


ADDED_COLUMNS = (
    AddedColumn(2, ("appVersion",), "app_version", "string"),
    AddedColumn(3, ("status", "battery"), "battery", "int"),
    AddedColumn(3, ("charging",), "charging", "boolean"),
    AddedColumn(3, ("tags",), "tags", "array<string>"),
)
LATEST_VERSION = max(field.version for field in ADDED_COLUMNS)


def schema_for_version(version: int) -> str:
    added_ddl = [
        f"{field.column} {field.type}"
        for field in ADDED_COLUMNS
        if field.version <= version
    ]
    return ", ".join(
        ["file_name string", ACCELEROMETER.ddl, "event_ts timestamp", *added_ddl]
    )


class VersionedEvents:
    """Events partitioned by schema version in ``<path>/rows``, with schemas in ``<path>/schemas``.

    Each file is written with only the columns of its version. A new version requires no rewrite,
    because columns missing from older Parquet files are read as null.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def read(self) -> DataFrame:
        """Read all rows with the latest schema, including ``file_name`` and ``schema_version``."""
        schema = f"schema_version int, {schema_for_version(LATEST_VERSION)}"
        events = read_partitions(
            self.spark, f"{self.path}/rows", schema, "schema_version"
        )
        return events.select("file_name", *events.drop("file_name").columns)

    def load(self, lines: DataFrame) -> None:
        """Append complete files (``file_name``, ``line_text``), skipping those already loaded.

        A file's schema version is the highest version that introduced a field found in the file.
        """
        files = lines.groupBy("file_name").agg(
            F.max(_infer_schema_version()).alias("version")
        )
        files = files.join(
            self.read().select("file_name").distinct(), "file_name", "left_anti"
        )
        files = materialize(files, "file-versions")
        for (version,) in sorted(files.select("version").distinct().collect()):
            version_lines = lookup_join(
                lines, files.filter(col("version") == version), on=["file_name"]
            )
            folders.write_note(
                self.spark,
                f"{self.path}/schemas/{version}",
                schema_for_version(version),
            )
            partition_path = f"{self.path}/rows/schema_version={version}"
            _parse(version_lines, version).write.mode("append").parquet(partition_path)


def _infer_schema_version() -> Column:
    # Field names are either literal or Unicode-escaped, so a regex check avoids parsing most lines.
    line = col("line_text")
    field_versions = {field.path[0]: field.version for field in ADDED_COLUMNS}
    field_names = json_lines.field_names(
        when(line.rlike("|".join([*field_versions, r"\\u"])), line)
    )
    version_map = create_map(
        *(lit(item) for pair in field_versions.items() for item in pair)
    )
    return coalesce(
        array_max(transform(field_names, lambda name: version_map[name])), lit(1)
    )


def _parse(lines: DataFrame, version: int) -> DataFrame:
    events = parse_lines(lines, ACCELEROMETER).withColumn(
        "event_ts", instant("event_epoch")
    )
    if added_fields := [field for field in ADDED_COLUMNS if field.version <= version]:
        tokens = json_lines.extract_tokens(
            col("line_text"), [field.path[0] for field in added_fields]
        )
        column_exprs = {
            field.column: json_lines.get_value_at_path(
                col("tokens"), field.path, field.type
            )
            for field in added_fields
        }
        events = with_column_no_pushdown(events, "tokens", tokens).withColumns(
            column_exprs
        )
    return events.select(*StructType.fromDDL(schema_for_version(version)).names)
