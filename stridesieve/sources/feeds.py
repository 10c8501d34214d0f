"""Read JSON Lines feeds using their declared schemas."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    replace,
    substr,
    substring_index,
    url_decode,
    when,
)

from stridesieve.functions import json_lines
from stridesieve.functions.rules import any_null
from stridesieve.operators.projection import with_column_no_pushdown
from stridesieve.schemas import Feed
from stridesieve.sources import folders


def read_feed(spark: SparkSession, input_dir: str, feed: Feed) -> DataFrame:
    """Read every file or directory in ``input_dir`` that is named after the feed.

    For customers, this matches files like ``customers.json`` and ``customers-2025-01.json.gz``,
    plus ``customers/`` and ``feed=customers/``, but not outputs such as ``customers_parsed/``.
    """
    name = feed.name
    return read_json_lines(
        spark, f"{input_dir}/{{{name},{name}.*,{name}-*,feed={name}}}", feed
    )


def read_json_lines(spark: SparkSession, path: str, feed: Feed) -> DataFrame:
    """Read a path or glob into one typed row per non-blank line. Invalid lines do not raise."""
    lines = spark.read.text(
        folders.resolve_input_paths(spark, path), recursiveFileLookup=True
    )
    return parse_lines(lines.toDF("line_text"), feed).select(*feed.columns)


def parse_lines(lines: DataFrame, feed: Feed) -> DataFrame:
    """Parse each non-blank ``line_text`` into the feed's columns, in batch or streaming mode.

    Adds ``defect``: the first of ``malformed``, ``wrong_type`` and ``missing_required`` that
    applies, or null for a valid line. See :func:`~stridesieve.functions.json_lines.parse_record`.
    """
    line = col("line_text")
    record = json_lines.parse_record(
        line, {field.json_name: field.type for field in feed.fields}
    )
    parsed = with_column_no_pushdown(
        lines.filter(~json_lines.is_blank(line)), "_record", record
    ).selectExpr(
        *lines.columns,
        *(f"_record.`{field.json_name}` AS {field.column}" for field in feed.fields),
        f"_record.{json_lines.CORRUPT_RECORD_COLUMN} AS defect",
    )
    missing_required = when(any_null(feed.required_columns), "missing_required")
    return parsed.withColumn("defect", coalesce("defect", missing_required))


def to_lines_with_file_name(text_df: DataFrame) -> DataFrame:
    """Select ``line_text`` and ``file_name`` from a batch or streaming text source."""
    return text_df.select(
        col("value").alias("line_text"), _file_name().alias("file_name")
    )


def _file_name() -> Column:
    """Return the source file name. Paths are URL-encoded; partition values are encoded twice."""

    def unescape(text: Column) -> Column:
        return url_decode(replace(text, lit("+"), lit("%2B")))

    path = col("_metadata.file_path")
    parent_dir = substring_index(substring_index(path, "/", -2), "/", 1)
    prefix = "file_name="
    partition_value = unescape(unescape(substr(parent_dir, lit(len(prefix) + 1))))
    base_name = unescape(substring_index(path, "/", -1))
    return when(parent_dir.startswith(prefix), partition_value).otherwise(base_name)
