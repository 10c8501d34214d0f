"""Table maintenance for customer updates, consent changes and incremental loads."""

from __future__ import annotations

import secrets
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stridesieve.console import show
from stridesieve.operators import customer_records
from stridesieve.operators.alignment import curate
from stridesieve.plans import backfill
from stridesieve.plans.customer_table import (
    CustomerTable,
    estimate_bucket_count,
    count_missing_emails,
)
from stridesieve.plans.encrypted_customers import EncryptedCustomers
from stridesieve.plans.incremental import (
    IncrementalCuratedTable,
    IncrementalValidatedTable,
    choose_partition_period,
)
from stridesieve.plans.reconcile import ConsentedEvents
from stridesieve.quality import audits
from stridesieve.queries.inputs import (
    read_customer_tables,
    read_phone_tables,
    read_sensor_tables,
)
from stridesieve.queries.stages_sql import CUSTOMER_COLUMNS, TABLE_CTES
from stridesieve.schemas import CUSTOMERS
from stridesieve.settings import Settings
from stridesieve.sources.replay import iter_quarterly_batches
from stridesieve.sources.scratch import scratch_path
from stridesieve.sources.tables import read_table, read_tables, store

CUSTOMERS_UPSERT_SQL = f"{TABLE_CTES} SELECT {CUSTOMER_COLUMNS} FROM current_records"


def customers_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert customer updates into a stored table, keeping the latest record per email."""
    customers, updates = read_customer_tables(spark, data_dir)
    table = CustomerTable(
        spark, scratch_path(spark, "customers"), estimate_bucket_count(customers)
    )
    table.merge("export", customers)
    table.merge("edits", updates)
    show("Records left out", count_missing_emails(customers, updates))
    return table.read().select(*CUSTOMERS.columns)


def customers_encrypted_store(
    spark: SparkSession, data_dir: str, secret_pair: tuple[str, str] | None = None
) -> DataFrame:
    """Write an encrypted customer table, rotate the secret, and read it back with the new one.

    ``secret_pair`` holds the old and new secrets. If omitted, both are randomly generated.
    """
    old_secret, new_secret = secret_pair or (secrets.token_hex(), secrets.token_hex())
    table = EncryptedCustomers(spark, scratch_path(spark, "encrypted_customers"))
    table.write(read_table(spark, data_dir, "customers"), old_secret)
    table.change_secret(old_secret, new_secret)
    return table.read(new_secret)


CUSTOMER_HISTORY_SQL = f"{TABLE_CTES} SELECT * FROM history"


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an SCD Type 2 history of each customer's device and research consent."""
    records = customer_records.union_customer_records(
        *read_customer_tables(spark, data_dir)
    )
    return store(
        customer_records.build_version_history(records), scratch_path(spark, "history")
    )


CURATED_POINT_IN_TIME_SQL = f"""{TABLE_CTES}
SELECT email, version_no, h.serial_number, event_ts, x, y, z, distance_from_object
FROM unique_events
JOIN history h ON email = user_email AND consent_ts <= event_ts
     AND (valid_from <= event_ts OR version_no = 1) AND (event_ts < valid_to OR valid_to IS NULL)
JOIN readings r ON r.serial_number = h.serial_number AND sensor_ts = event_ts"""


def curated_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate each event using the customer's consent and device as of the event time."""
    events, readings = read_tables(spark, data_dir, "accelerometer", "step_trainer")
    return customer_records.curate_as_of_event_time(
        events, customer_history(spark, data_dir), readings
    )


CURATED_CONSENT_AUDIT_SQL = f"""{TABLE_CTES}
SELECT email, if(share_with_research_as_of_date IS NULL, 'no_consent', 'pre_consent') AS reason,
       count(*) AS row_count, min(event_ts) AS first_ts, max(event_ts) AS last_ts
FROM curated LEFT JOIN current_records USING (email)
WHERE (share_with_research_as_of_date <= epoch(event_ts)) IS NOT TRUE
GROUP BY ALL"""


def curated_consent_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report customers whose stored curated rows are not covered by their latest consent."""
    curated = store(
        curate(*read_sensor_tables(spark, data_dir)), scratch_path(spark, "curated")
    )
    return audits.find_consent_violations(
        curated, _read_current_records(spark, data_dir)
    )


def _read_current_records(spark: SparkSession, data_dir: str) -> DataFrame:
    records = customer_records.union_customer_records(
        *read_customer_tables(spark, data_dir)
    )
    return customer_records.get_latest_records(records)


CONSENT_CHANGE_RECONCILE_SQL = f"""{TABLE_CTES},
formerly AS (SELECT user_email, event_ts FROM valid_events),
henceforth AS (
    SELECT user_email, event_ts FROM unique_events
    JOIN current_records ON email = user_email AND share_with_research_as_of_date <= event_epoch)
SELECT *, 'deleted' AS change_type FROM (FROM formerly EXCEPT FROM henceforth)
UNION ALL
SELECT *, 'inserted' FROM (FROM henceforth EXCEPT FROM formerly)"""


def consent_change_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the valid events, reconcile them with consent updates, and return the change log."""
    events, customers = read_phone_tables(spark, data_dir)
    table = ConsentedEvents(spark, scratch_path(spark, "consented_events"))
    table.reconcile(events, customers)
    return table.reconcile(events, _read_current_records(spark, data_dir))


VALIDATED_INCREMENTAL_MERGE_SQL = f"""{TABLE_CTES}
SELECT user_email, event_ts, x, y, z, copies
FROM valid_events
JOIN (SELECT user_email, event_ts, count(*) AS copies FROM phone_events WHERE in_range GROUP BY ALL)
USING (user_email, event_ts)"""


def validated_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the validated table in quarterly batches, merging late and redelivered events."""
    events, customers = read_phone_tables(spark, data_dir)
    table = IncrementalValidatedTable(
        spark, scratch_path(spark, "validated"), period=choose_partition_period(events)
    )
    for quarter, (new_events,) in iter_quarterly_batches(events):
        table.merge(quarter, new_events, customers)
    return table.read()


CURATED_INCREMENTAL_MERGE_SQL = f"{TABLE_CTES} SELECT * FROM curated"


def curated_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the curated table in quarterly batches, joining events and readings across batches."""
    events, customers, readings = read_sensor_tables(spark, data_dir)
    period = choose_partition_period(events, readings)
    table = IncrementalCuratedTable(
        spark, scratch_path(spark, "curated"), period=period
    )
    for quarter, (new_events, new_readings) in iter_quarterly_batches(events, readings):
        table.merge(quarter, new_events, new_readings, customers)
    return table.read()


def _curated_sql(predicate: str) -> str:
    return f"""
        SELECT o.email, o.customer_name, o.birth_day_date, o.serial_number, event_ts, x, y, z,
               distance_from_object, date_trunc('month', event_ts)::DATE AS month_start
        FROM (SELECT * FROM phone_events WHERE in_range AND ({predicate})
              QUALIFY row_number() OVER (PARTITION BY user_email, event_epoch ORDER BY x, y, z) = 1)
        JOIN people p ON p.email = user_email AND consent <= event_epoch
        JOIN owned_readings o ON o.email = user_email AND sensor_ts = event_ts"""


_STRICT_SETTINGS = Settings(axis_min=-1.5, axis_max=1.5)
_STRICT_RANGE_PREDICATE = "greatest(abs(x), abs(y), abs(z)) <= 1.5"

CURATED_CHANGE_PREVIEW_SQL = f"""{TABLE_CTES},
old_rows AS ({_curated_sql("true")}),
new_rows AS ({_curated_sql(_STRICT_RANGE_PREDICATE)})
SELECT month_start, count(*) FILTER (fate = 'kept') AS kept_rows,
       count(*) FILTER (fate = 'removed') AS removed_rows,
       count(*) FILTER (fate = 'added') AS added_rows
FROM (SELECT *, 'kept' AS fate FROM (FROM old_rows INTERSECT ALL FROM new_rows)
      UNION ALL SELECT *, 'removed' FROM (FROM old_rows EXCEPT ALL FROM new_rows)
      UNION ALL SELECT *, 'added' FROM (FROM new_rows EXCEPT ALL FROM old_rows))
GROUP BY month_start"""


def curated_change_preview(
    spark: SparkSession, data_dir: str, settings: Settings = _STRICT_SETTINGS
) -> DataFrame:
    """Preview a backfill with ``settings`` (default: 1.5 g limits) as a monthly curated diff."""
    tables = read_sensor_tables(spark, data_dir)
    return audits.diff_by_month(curate(*tables), curate(*tables, settings))


CURATED_MONTH_BACKFILL_SQL = TABLE_CTES + _curated_sql(
    f"event_ts < '2025-10-01' OR event_ts >= '2026-01-01' OR {_STRICT_RANGE_PREDICATE}"
)


def curated_month_backfill(
    spark: SparkSession,
    data_dir: str,
    first_month: date = date(2025, 10, 1),
    last_month: date = date(2025, 12, 1),
    settings: Settings = _STRICT_SETTINGS,
) -> DataFrame:
    """Write the curated table by month, then backfill a range (default: Q4 2025, 1.5 g limits)."""
    tables = read_sensor_tables(spark, data_dir)
    path = scratch_path(spark, "curated_by_month")
    backfill.write_by_month(curate(*tables), path)
    backfill.backfill_months(*tables, path, first_month, last_month, settings)
    return backfill.read_by_month(spark, path)
