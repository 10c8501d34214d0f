"""Quarantine invalid records with a rejection reason instead of dropping them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from stridesieve.operators.projection import union_all
from stridesieve.operators.validation import classify_events
from stridesieve.quality.landing import parse_feed
from stridesieve.schemas import FEEDS
from stridesieve.settings import DEFAULTS, Settings
from stridesieve.sources.scratch import materialize
from stridesieve.sources.tables import store


def quarantine_events(
    events: DataFrame, customers: DataFrame, path: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write and return every event that fails validation, with its ``reject_reason``."""
    rejected = classify_events(events, customers, settings).filter("verdict != 'kept'")
    return store(rejected.withColumnRenamed("verdict", "reject_reason"), path)


def quarantine_lines(lines: DataFrame, output_dir: str) -> DataFrame:
    """Validate raw lines against the declared schemas and return the invalid ones.

    Invalid lines are written unchanged to ``<output_dir>/quarantine`` with their ``reason``. Valid
    lines are written as typed rows to ``<output_dir>/<feed>``. Each line is parsed only once.
    """
    parsed = union_all(*(parse_feed(lines, feed) for feed in FEEDS))
    parsed = parsed.withColumn("line_text", expr("if(defect IS NULL, NULL, line_text)"))
    parsed = materialize(parsed, "parsed-lines")
    for feed in FEEDS:
        valid = parsed.filter(f"feed = '{feed.name}' AND defect IS NULL")
        store(valid.select(*feed.columns), f"{output_dir}/{feed.name}")
    invalid = parsed.filter("defect IS NOT NULL").selectExpr(
        *lines.columns, "defect AS reason"
    )
    return store(invalid, f"{output_dir}/quarantine")
