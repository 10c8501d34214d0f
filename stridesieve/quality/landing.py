"""Audits of raw lines, given as rows of ``line_id``, ``feed``, ``file_name`` and ``line_text``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    expr,
    isnull,
    map_keys,
    map_values,
    reverse,
    sha2,
    unhex,
    when,
)

from stridesieve.functions import json_lines
from stridesieve.functions.rules import axes_in_range
from stridesieve.functions.times import to_exact_epoch
from stridesieve.operators.alignment import MATCH_KEY
from stridesieve.operators.checks import tie_breakers
from stridesieve.operators.consent import (
    select_by_user_email,
    earliest_consents,
    release,
)
from stridesieve.operators.normalize import normalize_readings
from stridesieve.operators.projection import with_column_no_pushdown, min_row_per_key
from stridesieve.operators.skew import lookup_join, flag_first_per_key
from stridesieve.schemas import ACCELEROMETER, CUSTOMERS, FEEDS, STEP_TRAINER, Feed
from stridesieve.settings import DEFAULTS, Settings
from stridesieve.sources.feeds import parse_lines
from stridesieve.sources.scratch import materialize


def parse_feed(lines: DataFrame, feed: Feed) -> DataFrame:
    """Parse one feed's non-blank lines into typed columns plus a ``defect`` column."""
    return parse_lines(lines.filter(col("feed") == feed.name), feed)


def profile_json_fields(lines: DataFrame) -> DataFrame:
    """Profile the top-level fields and JSON types observed per feed, with the first file for each.

    If a line has duplicate keys, the last value is used.
    """
    parsed = with_column_no_pushdown(
        lines, "tokens", json_lines.extract_tokens(col("line_text"))
    )
    reversed_tokens = parsed.withColumns(
        {"names": reverse(map_keys("tokens")), "values": reverse(map_values("tokens"))}
    )
    fields = reversed_tokens.selectExpr(
        "*", "explode(array_distinct(names)) AS name"
    ).withColumn("value", expr("values[array_position(names, name) - 1]"))
    # min() on a string forces a sort aggregate, so first count per file with a hash aggregate.
    json_type = json_lines.json_type(col("value")).alias("json_type")
    counts_per_file = fields.groupBy("feed", "file_name", "name", json_type).count()
    field_name = json_lines.unmark(col("name")).alias("field_name")
    observed_fields = counts_per_file.groupBy("feed", field_name, "json_type").agg(
        F.sum("count").alias("line_count"), F.min("file_name").alias("first_file")
    )
    declared_fields = [
        f"{feed.name}.{field.json_name}" for feed in FEEDS for field in feed.fields
    ]
    return observed_fields.withColumn(
        "is_declared", concat_ws(".", "feed", "field_name").isin(declared_fields)
    )


def audit_files(lines: DataFrame) -> DataFrame:
    """Count the blank, malformed, JSON object and resent lines in each input file.

    An object line is resent if its text first appeared in another file of the same feed. Lines are
    compared by SHA-256 digest to avoid shuffling long strings.
    """
    line = col("line_text")
    is_object = isnull(
        json_lines.parse_record(line, {})[json_lines.CORRUPT_RECORD_COLUMN]
    )
    digest = when(is_object, unhex(sha2(line, 256))).alias("digest")
    digest_counts = lines.groupBy("feed", "file_name", digest).agg(
        count("*").alias("lines"),
        count_if(json_lines.is_blank(line)).alias("blank"),
        F.min("line_id").alias("first_line_id"),
    )
    flagged = flag_first_per_key(
        materialize(digest_counts, "line-digests"),
        ["digest", "feed"],
        ["first_line_id"],
    )
    return flagged.groupBy("feed", "file_name").agg(
        expr("sum(lines) AS line_count"),
        expr("sum(blank) AS blank_lines"),
        expr("sum(if(digest IS NULL, lines - blank, 0)) AS malformed_lines"),
        expr("sum(if(digest IS NULL, 0, lines)) AS object_lines"),
        expr("sum(if(digest IS NULL OR is_first, 0, lines)) AS resent_lines"),
    )


def trace_lineage(lines: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Trace each exact match from the curation job to its event, customer and reading lines.

    If several lines parse to the event kept by deduplication, the lowest ``line_id`` is its source.
    """
    customers = parse_feed(lines, CUSTOMERS).selectExpr(
        "line_id AS customer_line_id", "email", "serial_number", settings.consent_column
    )
    events = parse_feed(lines, ACCELEROMETER).filter(axes_in_range(settings))
    events = events.select(*ACCELEROMETER.columns, "line_id")
    keys = settings.key_columns
    events = min_row_per_key(events, keys, tie_breakers(events, keys))
    events = events.selectExpr("line_id AS event_line_id", "user_email", "event_epoch")
    readings = normalize_readings(parse_feed(lines, STEP_TRAINER), settings).select(
        col("line_id").alias("reading_line_id"),
        "serial_number",
        to_exact_epoch("sensor_ts").alias("event_epoch"),
    )
    customers = materialize(customers, "customer-lines")
    events = materialize(events, "event-lines")
    readings = materialize(readings.dropna(), "reading-lines")

    owners = select_by_user_email(customers, "customer_line_id", "serial_number")
    owner_events = release(
        events, earliest_consents(customers, settings), owners, settings=settings
    )
    return lookup_join(readings, owner_events, on=MATCH_KEY).selectExpr(
        "event_line_id",
        "customer_line_id",
        "reading_line_id",
        "user_email AS email",
        "serial_number",
        "timestamp_seconds(event_epoch) AS event_ts",
    )
