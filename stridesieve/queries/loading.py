"""Queries that load and normalize the feeds and audit their raw lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stridesieve.console import show
from stridesieve.operators.normalize import (
    normalize_customers,
    normalize_events,
    normalize_readings,
)
from stridesieve.plans.quarantine import quarantine_lines
from stridesieve.plans.versioned_events import VersionedEvents
from stridesieve.quality import landing
from stridesieve.queries.stages_sql import CUSTOMER_COLUMNS, LANDING_CTES, TABLE_CTES
from stridesieve.schemas import ACCELEROMETER, CUSTOMERS, FEEDS, STEP_TRAINER, Feed
from stridesieve.settings import Settings
from stridesieve.sources.feeds import to_lines_with_file_name, read_feed
from stridesieve.sources.replay import restore_feeds, restore_files
from stridesieve.sources.scratch import scratch_path
from stridesieve.sources.tables import read_table, store


def _load(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    lines = read_table(spark, data_dir, "landing_lines")
    df = read_feed(spark, restore_feeds(lines.filter(lines.feed == feed.name)), feed)
    show(f"First rows of {feed.name}", df, limit=3)
    return df


LOAD_CUSTOMERS_SQL = f"{LANDING_CTES} SELECT {CUSTOMER_COLUMNS} FROM raw_customers"


def load_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the customer feed from JSON Lines files using its declared schema."""
    return _load(spark, data_dir, CUSTOMERS)


LOAD_ACCELEROMETER_SQL = f"""{LANDING_CTES}
SELECT user_email, event_epoch, x, y, z, event_ts FROM phone_events"""


def load_accelerometer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the phone feed from JSON Lines files and add event timestamps."""
    return normalize_events(_load(spark, data_dir, ACCELEROMETER))


LOAD_STEP_TRAINER_SQL = f"""{LANDING_CTES}
SELECT sensor_reading_time, serial_number, distance_from_object FROM raw_step_trainer"""


def load_step_trainer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the device feed from JSON Lines files, leaving timestamp strings unparsed."""
    return _load(spark, data_dir, STEP_TRAINER)


def feed_schema_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the phone feed's files into one table, parsing each with its own schema version."""
    lines = read_table(spark, data_dir, "landing_lines")
    files = restore_files(lines.filter(lines.feed == ACCELEROMETER.name))
    table = VersionedEvents(spark, scratch_path(spark, "versioned_events"))
    table.load(
        to_lines_with_file_name(spark.read.text(files, recursiveFileLookup=True))
    )
    return table.read()


CUSTOMERS_PARSED_SQL = f"""{TABLE_CTES}
SELECT {CUSTOMER_COLUMNS}, birth_day_date,
       make_timestamp(registration_date * 1000000) AS registration_ts,
       make_timestamp(last_update_date * 1000000) AS last_update_ts,
       make_timestamp(consent * 1000000) AS consent_ts
FROM people"""


def customers_parsed(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Write the customer records with parsed birth dates and timestamps."""
    customers = normalize_customers(read_table(spark, data_dir, "customers"))
    return store(customers, path or scratch_path(spark, "customers_parsed"))


ACCELEROMETER_PARSED_SQL = f"""{TABLE_CTES}
SELECT user_email, event_epoch, x, y, z, event_ts FROM phone_events"""


def accelerometer_parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add an event timestamp to every raw phone event."""
    return normalize_events(read_table(spark, data_dir, "accelerometer"))


STEP_TRAINER_PARSED_SQL = f"""{TABLE_CTES}
SELECT sensor_reading_time, serial_number, distance_from_object, sensor_ts FROM readings"""


def step_trainer_parsed(
    spark: SparkSession, data_dir: str, zone: str = "+11:00"
) -> DataFrame:
    """Parse raw device reading timestamps, assuming ``zone`` for those without a zone suffix."""
    readings = read_table(spark, data_dir, "step_trainer").select(*STEP_TRAINER.columns)
    return normalize_readings(readings, Settings(device_zone=zone))


STEP_TRAINER_NAMED_ZONE_SQL = f"""{TABLE_CTES}
SELECT sensor_reading_time, serial_number, distance_from_object,
       CASE WHEN part.suffix = ''
                 AND timezone('Australia/Sydney', timezone('UTC', sensor_ts))
                     != try_cast(part.clock AS TIMESTAMP)
            THEN sensor_ts + INTERVAL 1 HOUR ELSE sensor_ts END AS sensor_ts
FROM readings"""


def step_trainer_named_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse reading timestamps for devices on Sydney time, accounting for daylight saving."""
    return step_trainer_parsed(spark, data_dir, zone="Australia/Sydney")


_CLASSIFIED_LINES = " UNION ALL ".join(
    "SELECT line_id, feed, file_name, line_text, CASE WHEN doc IS NULL THEN 'malformed' WHEN "
    + " OR ".join(
        f"(json_type(doc, '$.{field.json_name}') != 'NULL' AND {field.column} IS NULL)"
        for field in feed.fields
    )
    + " THEN 'wrong_type' WHEN "
    + " OR ".join(f"{column} IS NULL" for column in feed.required_columns)
    + f" THEN 'missing_required' END AS reason FROM raw_{feed.name}"
    for feed in FEEDS
)
LINE_QUARANTINE_SQL = (
    f"{LANDING_CTES} SELECT * FROM ({_CLASSIFIED_LINES}) WHERE reason IS NOT NULL"
)


def line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed, wrongly typed or incomplete lines and write the rest as typed rows."""
    lines = read_table(spark, data_dir, "landing_lines")
    return quarantine_lines(lines, scratch_path(spark, "line_quarantine"))


_DECLARED_FIELDS = [
    f"{feed.name}.{field.json_name}" for feed in FEEDS for field in feed.fields
]
SCHEMA_DRIFT_REPORT_SQL = f"""{LANDING_CTES}
SELECT feed, field.key AS field_name,
       CASE field.type WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'float'
                       WHEN 'BIGINT' THEN 'integer' WHEN 'UBIGINT' THEN 'integer'
                       ELSE lower(field.type) END AS json_type,
       count(*) AS line_count, min(file_name) AS first_file,
       list_contains({_DECLARED_FIELDS}, feed || '.' || field.key) AS is_declared
FROM json_lines, json_each(doc) AS field GROUP BY ALL"""


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every field and JSON type observed in the feeds to detect schema drift early."""
    return landing.profile_json_fields(read_table(spark, data_dir, "landing_lines"))


LANDING_FILE_AUDIT_SQL = f"""{LANDING_CTES}
SELECT feed, file_name, count(*) AS line_count, count(*) FILTER (is_blank) AS blank_lines,
       count(*) FILTER (doc IS NULL AND NOT is_blank) AS malformed_lines,
       count(doc) AS object_lines, count(doc) FILTER (first_file != file_name) AS resent_lines
FROM (SELECT *, arg_min(file_name, line_id) OVER (PARTITION BY feed, line_text) AS first_file
      FROM json_lines)
GROUP BY ALL"""


def landing_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the total, blank, malformed and resent lines in each landing file."""
    return landing.audit_files(read_table(spark, data_dir, "landing_lines"))


CURATED_LINEAGE_SQL = f"""{LANDING_CTES}
SELECT e.line_id AS event_line_id, p.line_id AS customer_line_id, r.line_id AS reading_line_id,
       p.email, p.serial_number, event_ts
FROM (SELECT * FROM phone_events WHERE in_range QUALIFY row_number() OVER (
          PARTITION BY user_email, event_epoch ORDER BY x, y, z, line_id) = 1) e
JOIN earliest ON earliest.email = user_email AND earliest.consent <= event_epoch
JOIN people p ON p.email = user_email
JOIN readings r ON r.serial_number = p.serial_number AND sensor_ts = event_ts"""


def curated_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each curated match back to its raw event, customer and reading lines."""
    return landing.trace_lineage(read_table(spark, data_dir, "landing_lines"))
