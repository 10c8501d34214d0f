"""Reconcile stored events with consent changes, including retroactive ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, timestamp_seconds

from stridesieve.functions.times import is_valid_epoch, instant, utc_period
from stridesieve.operators.consent import USER_KEY, earliest_consents
from stridesieve.operators.projection import union_all
from stridesieve.operators.skew import lookup_join
from stridesieve.operators.validation import filter_valid_axes
from stridesieve.schemas import ACCELEROMETER
from stridesieve.settings import DEFAULTS, Settings
from stridesieve.sources.scratch import materialize
from stridesieve.sources.stored_table import StoredTable
from stridesieve.sources.tables import read_partitions, store

MONTH_COLUMN = "month_start"


class ConsentedEvents:
    """Valid events allowed by the most recently applied consents, partitioned by UTC month.

    Each numbered revision stores a consent snapshot under ``<path>/consents`` and a change log under
    ``<path>/changes``. Both are written before the events are updated and take effect only once that
    update commits, so the next call either redoes or completes an interrupted revision.
    """

    def __init__(self, spark: SparkSession, path: str, settings: Settings = DEFAULTS):
        settings.require_event_keys()
        self.spark = spark
        self.path = path
        self.settings = settings
        self.table = StoredTable(
            spark, path, f"{ACCELEROMETER.ddl}, {MONTH_COLUMN} date", MONTH_COLUMN
        )

    def read(self) -> DataFrame:
        """Return the stored events."""
        return (
            self.table.read()
            .drop(MONTH_COLUMN)
            .withColumn("event_ts", instant("event_epoch"))
        )

    def change_log(self) -> DataFrame:
        """Return the changes from all committed revisions, each with its ``revision``."""
        schema = (
            "user_email string, event_ts timestamp, change_type string, revision int"
        )
        committed_revisions = self.table.ledger.names()
        return read_partitions(
            self.spark, f"{self.path}/changes", schema, "revision", committed_revisions
        )

    def reconcile(self, events: DataFrame, customers: DataFrame) -> DataFrame:
        """Apply the consents in ``customers`` to the table and return this revision's change log.

        Events that are no longer allowed are ``deleted`` from the files, and newly allowed ones are
        ``inserted`` from the raw ``events``, so the first call performs the initial load. Only events
        of users whose consent changed are validated, and only affected months are rewritten. The log
        identifies events by user and timestamp; sensor values are stored only in the table.
        """
        self.table.finish_staged()
        revision = len(self.table.ledger.names())
        changed_consents = self._moved_consents(revision, customers)
        was_allowed = expr("coalesce(event_epoch >= old_consent, false)")
        is_allowed = expr("coalesce(event_epoch >= new_consent, false)")
        is_revoked = was_allowed & ~is_allowed

        timestamped = events.filter(is_valid_epoch("event_epoch"))
        newly_allowed = lookup_join(timestamped, changed_consents, on=USER_KEY).filter(
            is_allowed & ~was_allowed
        )
        month = utc_period(timestamp_seconds("event_epoch"))
        inserted = (
            filter_valid_axes(newly_allowed, self.settings)
            .merged()
            .withColumn(MONTH_COLUMN, month)
        )
        deleted = lookup_join(self.table.read(), changed_consents, on=USER_KEY).filter(
            is_revoked
        )

        changes = union_all(
            inserted.withColumn("change_type", lit("inserted")),
            deleted.withColumn("change_type", lit("deleted")),
        ).selectExpr(
            *USER_KEY, "timestamp_seconds(event_epoch) AS event_ts", "change_type"
        )
        change_log = store(changes, f"{self.path}/changes/revision={revision}")

        months = self.table.partitions_of(
            change_log.withColumn(MONTH_COLUMN, utc_period("event_ts"))
        )
        existing_rows = self.table.read(months)
        remaining = lookup_join(
            existing_rows, changed_consents, on=USER_KEY, how="left"
        ).filter(~is_revoked)
        reconciled = union_all(remaining.select(*existing_rows.columns), inserted)
        self.table.commit(str(revision), reconciled, months)
        return change_log

    def _moved_consents(self, revision: int, customers: DataFrame) -> DataFrame:
        """Snapshot this revision's consents and return those that changed since the previous one."""
        current = store(
            earliest_consents(customers, self.settings),
            f"{self.path}/consents/{revision}",
        )
        if revision == 0:
            initial = current.withColumnRenamed("consent_epoch", "new_consent")
            return initial.withColumn("old_consent", lit(None).cast("bigint"))
        previous = self.spark.read.schema(current.schema).parquet(
            f"{self.path}/consents/{revision - 1}"
        )
        joined = previous.toDF(*USER_KEY, "old_consent").join(
            current.toDF(*USER_KEY, "new_consent"), USER_KEY, "full"
        )
        return materialize(
            joined.filter("NOT old_consent <=> new_consent"), "moved-consents"
        )
