"""Queries for the batch job, the curated table and its derived views."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from stridesieve.console import show
from stridesieve.operators import alignment
from stridesieve.operators.normalize import normalize_events
from stridesieve.operators.projection import union_all
from stridesieve.plans.curation_job import (
    CurationJob,
    read_curated,
    run_curation,
    run_from_file,
    write_curated,
)
from stridesieve.plans.exports import export_by_purpose, export_masked
from stridesieve.quality import profiles
from stridesieve.queries.inputs import read_phone_tables, read_sensor_tables
from stridesieve.queries.stages_sql import LANDING_CTES, TABLE_CTES
from stridesieve.schemas import AXES, DISTANCE
from stridesieve.session import get_masking_secret
from stridesieve.settings import DEFAULTS, Settings
from stridesieve.sources import folders
from stridesieve.sources.replay import restore_feeds
from stridesieve.sources.scratch import scratch_path
from stridesieve.sources.tables import read_files, read_table, store

CURATION_JOB_SQL = f"{LANDING_CTES} SELECT * FROM curated"


def curation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch job on the landing files, print its reports and return the curated table."""
    input_dir = restore_feeds(read_table(spark, data_dir, "landing_lines"))
    result = run_curation(spark, input_dir, scratch_path(spark, "curation"))
    show("Validation summary", result.validation_summary)
    show("Headline metrics", result.headline_metrics)
    return result.curated


CURATION_JOB_RESTART_SQL = f"{LANDING_CTES} SELECT * FROM run_counts"


def curation_job_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the batch job before it writes the curated table, restart it, and return its metrics."""
    input_dir = restore_feeds(read_table(spark, data_dir, "landing_lines"))
    output_dir = scratch_path(spark, "curation")
    for table in CurationJob(
        spark, input_dir, output_dir, DEFAULTS, run_id="drill"
    ).steps():
        if table == "accelerometer_validated":
            break
    return run_curation(spark, input_dir, output_dir, run_id="drill").headline_metrics


def stored_outputs_inspection(
    spark: SparkSession, data_dir: str, limit: int = 10
) -> DataFrame:
    """Run the batch job from a settings file and preview each output table."""
    job_dir = scratch_path(spark, "curation")
    job_paths = {
        "input_dir": restore_feeds(read_table(spark, data_dir, "landing_lines")),
        "output_dir": job_dir,
    }
    toml_lines = (
        f"{name} = {json.dumps(path, ensure_ascii=False)}"
        for name, path in job_paths.items()
    )
    folders.write_note(spark, f"{job_dir}/job.toml", "\n".join(toml_lines))
    run_from_file(spark, f"{job_dir}/job.toml")

    def preview_table(table: str) -> DataFrame:
        json_rows = profiles.rows_as_json(
            read_files(spark, f"{job_dir}/{table}/*.parquet"), limit
        )
        return json_rows.select(lit(table).alias("table_name"), "*")

    return union_all(
        *map(preview_table, ["customers_parsed", "accelerometer_validated", "curated"])
    )


CURATED_DATASET_SQL = f"{TABLE_CTES} SELECT * FROM curated"


def curated_dataset(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    path: str | None = None,
    mode: str = "overwrite",
) -> DataFrame:
    """Write validated events joined to their customer and device readings at the same timestamp.

    The table is written to ``path`` using the Spark save ``mode``, or to a new directory if no
    path is given.
    """
    curated = alignment.curate(*read_sensor_tables(spark, data_dir), settings)
    return write_curated(curated, path or scratch_path(spark, "curated"), mode)


CURATION_CUSTOM_SETTINGS_SQL = f"""{TABLE_CTES}
SELECT email, customer_name, birth_day_date, serial_number, event_ts, x, y, z, distance_from_object
FROM (SELECT DISTINCT user_email, event_ts, x, y, z FROM phone_events
      WHERE abs(x) <= 2.5 AND abs(y) <= 2.5 AND abs(z) <= 2.5)
JOIN owned_readings ON email = user_email AND sensor_ts = event_ts"""


def curation_custom_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate with tighter axis limits, exact-match deduplication and consent checks disabled."""
    settings = Settings(
        axis_min=-2.5,
        axis_max=2.5,
        duplicate_keys=("user_email", "event_ts", "x", "y", "z"),
        enforce_consent=False,
        alignment="exact",
        device_zone="+11:00",
    )
    return curated_dataset(spark, data_dir, settings)


OWNER_DEVICE_MAP_SQL = f"""{TABLE_CTES}
SELECT user_email, event_epoch, x, y, z, event_ts, customer_name, birth_day_date, serial_number
FROM phone_events JOIN people ON email = user_email"""


def owner_device_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each raw event to its customer record and device, skipping the other curation steps."""
    events, customers = read_phone_tables(spark, data_dir)
    return alignment.join_owners(normalize_events(events), customers)


CURATED_WINDOW_SQL = f"""{TABLE_CTES}
SELECT email, serial_number, event_ts, x, y, z, sensor_ts, distance_from_object
FROM valid_events JOIN links ON email = user_email
JOIN (SELECT *, floor(epoch(sensor_ts))::BIGINT + unnest(range(-5, 6)) AS event_epoch
      FROM readings) USING (serial_number, event_epoch)
WHERE abs(epoch_us(sensor_ts) - epoch_us(event_ts)) <= 5000000
QUALIFY row_number() OVER (
    PARTITION BY email, serial_number, event_ts
    ORDER BY abs(epoch_us(sensor_ts) - epoch_us(event_ts)), sensor_ts,
             distance_from_object NULLS LAST) = 1"""


def curated_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each valid event to the nearest reading within five seconds to tolerate clock drift."""
    events, customers, readings = read_sensor_tables(spark, data_dir)
    return alignment.match_nearest(
        alignment.get_device_events(events, customers), readings
    ).selectExpr(
        "user_email AS email",
        "serial_number",
        "timestamp_seconds(event_epoch) AS event_ts",
        *AXES,
        "sensor_ts",
        DISTANCE,
    )


HEADLINE_METRICS_SQL = f"{TABLE_CTES} SELECT * FROM run_counts"


def headline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five row counts that summarize a run."""
    return profiles.compute_run_metrics(*read_sensor_tables(spark, data_dir))


def _write_and_read_curated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the curated table and read it back by glob pattern, as a downstream consumer would."""
    path = scratch_path(spark, "curated")
    curated_dataset(spark, data_dir, path=path)
    return read_curated(spark, f"{path}/*.parquet")


CURATED_PROFILE_SQL = f"""{TABLE_CTES}
SELECT count(*) AS row_count, min(event_ts) AS min_ts, max(event_ts) AS max_ts,
       count(DISTINCT serial_number) AS devices
FROM curated"""


def curated_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, time range and device count of the stored curated files."""
    return profiles.summarize_curated(_write_and_read_curated(spark, data_dir))


CURATED_PREVIEW_SQL = f"""{TABLE_CTES}
SELECT * FROM curated
ORDER BY serial_number, event_ts, email, customer_name NULLS FIRST, birth_day_date NULLS FIRST,
         x, y, z, distance_from_object NULLS FIRST
LIMIT 10"""


def curated_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten rows of the stored curated files."""
    return profiles.preview_curated(_write_and_read_curated(spark, data_dir), limit=10)


def approx_curated_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly and overall row counts and device and user estimates from stored sketches."""
    sketches = profiles.monthly_sketches(
        alignment.curate(*read_sensor_tables(spark, data_dir))
    )
    return profiles.estimate_from_sketches(
        store(sketches, scratch_path(spark, "monthly_sketches"))
    )


CONSENT_BY_PURPOSE_SQL = f"""{TABLE_CTES}
SELECT DISTINCT consent_purpose, user_email, event_ts, x, y, z
FROM unique_events JOIN (
    UNPIVOT customers
    ON share_with_research_as_of_date AS research, share_with_public_as_of_date AS public,
       share_with_friends_as_of_date AS friends
    INTO NAME consent_purpose VALUE consent) ON email = user_email AND consent <= event_epoch"""


def consent_by_purpose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export events per purpose (research, public, friends), filtered by that purpose's consent."""
    return export_by_purpose(
        *read_phone_tables(spark, data_dir), scratch_path(spark, "by_purpose")
    )


def curated_masked_export(
    spark: SparkSession, data_dir: str, secret: str | None = None
) -> DataFrame:
    """Export the curated table without names, emails, serial numbers or full birth dates.

    If ``secret`` is None, it is read from :func:`~stridesieve.session.get_masking_secret`.
    """
    secret = get_masking_secret(spark) if secret is None else secret
    return export_masked(
        *read_sensor_tables(spark, data_dir), scratch_path(spark, "masked"), secret
    )
