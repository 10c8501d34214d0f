"""A table of the latest record for each customer, maintained by upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64

from stridesieve.operators.customer_records import get_latest_records
from stridesieve.operators.projection import unpivot_metrics, union_all
from stridesieve.operators.skew import estimated_bytes
from stridesieve.schemas import CUSTOMERS
from stridesieve.sources.stored_table import StoredTable

SCHEMA = f"{CUSTOMERS.ddl}, update_id bigint, updates_seen bigint, bucket int"
MIN_BUCKETS = 8
BUCKET_BYTES = 32 << 20


def estimate_bucket_count(customers: DataFrame) -> int:
    """Estimate the bucket count at which a single update rewrites about ``BUCKET_BYTES``."""
    return min(max(estimated_bytes(customers) // BUCKET_BYTES, MIN_BUCKETS), 100_000)


class CustomerTable:
    """The latest record per email, hash-partitioned by email into ``buckets`` partitions.

    A merge rewrites every affected bucket, roughly one per update. Frequent small changes can
    therefore be buffered until the next merge in one of ``pending_slots`` extra partitions, numbered
    from -1 downward. Both counts must stay fixed for the lifetime of the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        buckets: int = MIN_BUCKETS,
        pending_slots: int = 0,
    ):
        self.table = StoredTable(spark, path, SCHEMA, "bucket", sort_by=["email"])
        self.buckets = buckets
        self.pending = range(-1, -1 - pending_slots, -1)

    def read(self) -> DataFrame:
        """Return the latest customer records with their ``update_id`` and ``updates_seen`` count."""
        stored = self.table.read().drop("bucket")
        return (
            _merge_latest_records(stored).select(*stored.columns)
            if self.pending
            else stored
        )

    def merge(self, change_id: str, records: DataFrame) -> None:
        """Upsert exported customer records or updates by email.

        A stale record never replaces a newer one, so merges can be applied in any order. Records
        with a null email are dropped, and a ``change_id`` that was already merged is skipped.
        """
        if not self.table.begin(change_id):
            return
        bucket = pmod(xxhash64("email"), self.buckets).cast("int")
        incoming = union_all(_with_update_count(records), self.table.read(self.pending))
        affected_buckets = self.table.partitions_of(
            incoming.withColumn("bucket", bucket)
        )
        merged = _merge_latest_records(
            union_all(self.table.read(affected_buckets), incoming)
        )
        self.table.commit(
            change_id,
            merged.withColumn("bucket", bucket),
            [*affected_buckets, *self.pending],
        )

    def hold(self, change_id: str, records: DataFrame, slot: int) -> None:
        """Write only to the given pending slot. Readers see the same result as after :meth:`merge`."""
        if not self.table.begin(change_id):
            return
        partition = self.pending[slot]
        buffered = _merge_latest_records(
            union_all(self.table.read([partition]), _with_update_count(records))
        )
        self.table.commit(
            change_id, buffered.withColumn("bucket", lit(partition)), [partition]
        )


def _with_update_count(records: DataFrame) -> DataFrame:
    has_update_id = "update_id" in records.columns
    return records.filter("email IS NOT NULL").withColumn(
        "updates_seen", lit(int(has_update_id))
    )


def _merge_latest_records(records: DataFrame) -> DataFrame:
    return get_latest_records(records, F.sum("updates_seen").alias("updates_seen"))


def count_missing_emails(*tables: DataFrame) -> DataFrame:
    """Count the records that a merge of these tables would drop for having a null email."""
    emails = union_all(*(table.select("email") for table in tables))
    return unpivot_metrics(
        emails.selectExpr("count_if(email IS NULL) AS null_email_rows")
    )
