"""Streaming jobs driven by replaying the input tables in arrival order.

Data is replayed in batches. Each job stops after a batch and resumes from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stridesieve.queries.stages_sql import LANDING_CTES, TABLE_CTES, RECORD_PRECEDENCE
from stridesieve.schemas import FEEDS
from stridesieve.sources.replay import arrive_in_order, land_files
from stridesieve.sources.scratch import scratch_path
from stridesieve.sources.tables import read_table
from stridesieve.streaming.customers import CustomerStream, LiveConsentStream
from stridesieve.streaming.devices import DeviceInactivityStream
from stridesieve.streaming.events import (
    CuratedStream,
    HourlyQualityStream,
    SessionStream,
    ValidatedStream,
)
from stridesieve.streaming.job import StreamJob
from stridesieve.streaming.landing import LandingIngestJob


def _new_stream_paths(spark: SparkSession) -> tuple[str, str]:
    return scratch_path(spark, "inbox"), scratch_path(spark, "stream")


def _create_job_with_customers(
    kind: type[StreamJob], spark: SparkSession, data_dir: str
) -> StreamJob:
    return kind(
        spark, *_new_stream_paths(spark), read_table(spark, data_dir, "customers")
    )


def _replay(job: StreamJob, data_dir: str, *names: str) -> DataFrame:
    tables = {name: read_table(job.spark, data_dir, name) for name in names}
    for _ in arrive_in_order(tables, job.inbox):
        job.catch_up()
    return job.read()


STREAM_LANDING_LOAD_SQL = LANDING_CTES + " UNION ALL ".join(
    "SELECT feed, file_name, count(*) AS row_count, count(*) FILTER ("
    + " OR ".join(f"{column} IS NULL" for column in feed.required_columns)
    + f") AS incomplete_rows FROM raw_{feed.name} GROUP BY ALL"
    for feed in FEEDS
)


def stream_landing_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each incoming JSON Lines file exactly once and return row counts per file."""
    job = LandingIngestJob(spark, *_new_stream_paths(spark))
    for _ in land_files(read_table(spark, data_dir, "landing_lines"), job.inbox):
        job.catch_up()
    return job.read()


def stream_validated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the event stream, quarantining late, future-dated and null-timestamp events."""
    return _replay(
        _create_job_with_customers(ValidatedStream, spark, data_dir),
        data_dir,
        "accelerometer",
    )


def stream_curated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the accelerometer and step trainer streams, regardless of which side arrives first."""
    job = _create_job_with_customers(CuratedStream, spark, data_dir)
    return _replay(job, data_dir, "accelerometer", "step_trainer")


STREAM_QUALITY_WINDOWS_SQL = f"""{TABLE_CTES}
SELECT date_trunc('hour', event_ts) AS hour_start, count(*) AS total_rows,
       count(*) FILTER (lacks_axis) AS null_axis_rows,
       count(*) FILTER (NOT lacks_axis AND NOT in_range) AS out_of_range_rows,
       count(*) FILTER (in_range AND consent IS NULL) AS no_consent_rows,
       count(*) FILTER (in_range AND event_epoch < consent) AS pre_consent_rows,
       count(*) FILTER (in_range AND event_epoch >= consent) AS passed_rows
FROM on_time_events GROUP BY ALL"""


def stream_quality_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the stream into hourly counts of rejected and passed events."""
    return _replay(
        _create_job_with_customers(HourlyQualityStream, spark, data_dir),
        data_dir,
        "accelerometer",
    )


STREAM_SESSIONS_SQL = f"""{TABLE_CTES},
pauses AS (
    SELECT *,
           event_epoch - lag(event_epoch) OVER (PARTITION BY user_email ORDER BY event_ts) AS pause
    FROM (SELECT DISTINCT user_email, event_epoch, event_ts FROM admitted_events))
SELECT user_email, min(event_ts) AS start_ts, max(event_ts) AS end_ts, count(*) AS event_count
FROM (SELECT *, count(*) FILTER (pause >= 300) OVER (PARTITION BY user_email ORDER BY event_ts)
                AS session_no FROM pauses)
GROUP BY user_email, session_no"""


def stream_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the event stream, merging sessions when delayed events fill the gap."""
    return _replay(
        _create_job_with_customers(SessionStream, spark, data_dir),
        data_dir,
        "accelerometer",
    )


STREAM_CUSTOMER_UPSERT_SQL = f"""{TABLE_CTES}
SELECT email, serial_number, make_timestamp(share_with_research_as_of_date * 1000000) AS consent_ts,
       make_timestamp(last_update_date * 1000000) AS last_update_ts,
       (SELECT count(*) FROM customer_updates u WHERE u.email = c.email) AS updates_seen
FROM current_records c"""


def stream_customer_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each customer's device and research consent from the update stream."""
    return _replay(
        _create_job_with_customers(CustomerStream, spark, data_dir),
        data_dir,
        "customer_updates",
    )


STREAM_LIVE_CONSENT_SQL = f"""{TABLE_CTES}
SELECT user_email, event_ts, x, y, z, received_epoch, serial_number
FROM (SELECT e.*, serial_number, share_with_research_as_of_date AS consent
      FROM (SELECT *, row_number() OVER () AS row_no FROM phone_events WHERE in_range) e
      JOIN records r ON email = user_email
           AND (r.received_epoch IS NULL OR r.received_epoch <= e.received_epoch)
      QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY {RECORD_PRECEDENCE}) = 1)
WHERE consent <= event_epoch"""


def stream_live_consent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter events by consent as of arrival time, so withdrawals take effect immediately."""
    job = _create_job_with_customers(LiveConsentStream, spark, data_dir)
    return _replay(job, data_dir, "customer_updates", "accelerometer")


STREAM_DEVICE_SILENCE_SQL = """
SELECT serial_number, make_timestamp(received_epoch * 1000000) AS last_seen_ts,
       make_timestamp(resumed * 1000000) AS resumed_ts
FROM (SELECT *, lead(received_epoch) OVER (PARTITION BY serial_number ORDER BY received_epoch)
                AS resumed, max(received_epoch) OVER () AS latest FROM step_trainer)
WHERE serial_number IS NOT NULL AND coalesce(resumed, latest) - received_epoch > 30 * 86400"""


def stream_device_silence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert when a step trainer is inactive for more than 30 days, and record when it resumes."""
    return _replay(
        DeviceInactivityStream(spark, *_new_stream_paths(spark)),
        data_dir,
        "step_trainer",
    )
