"""Streaming jobs that consume customer updates from ``<inbox>/customer_updates``."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull
from pyspark.sql.streaming import StreamingQuery

from stridesieve.functions.rules import axes_in_range
from stridesieve.operators.customer_records import (
    union_customer_records,
    compact_updates,
    release_as_of_arrival_time,
)
from stridesieve.operators.normalize import normalize_customers
from stridesieve.operators.projection import union_all
from stridesieve.plans.customer_table import CustomerTable
from stridesieve.schemas import ACCELEROMETER, CUSTOMERS, TABLE_SCHEMAS
from stridesieve.sources.tables import read_partitions, store
from stridesieve.streaming.job import StreamJob
from stridesieve.streaming.runtime import for_each_batch, read_table_stream


@dataclass(frozen=True)
class CustomerStream(StreamJob):
    """Maintains each customer's current record, using ``customers`` as the initial snapshot.

    Updates are visible immediately, but buckets are rewritten only every ``merge_every`` batches.
    """

    customers: DataFrame
    merge_every: int = 100

    def start(self, every: str | None = None) -> list[StreamingQuery]:
        self._table.merge("starting-state", self.customers)
        updates = self._arrivals("customer_updates")
        return [for_each_batch(updates, self.output_dir, self._apply, every)]

    def read(self) -> DataFrame:
        """Return each customer's device, consent and number of updates received."""
        current = normalize_customers(self._table.read(), self.settings)
        return current.select(
            "email", "serial_number", "consent_ts", "last_update_ts", "updates_seen"
        )

    @property
    def _table(self) -> CustomerTable:
        path = f"{self.output_dir}/customers"
        return CustomerTable(self.spark, path, pending_slots=self.merge_every - 1)

    def _apply(self, batch_id: str, edits: DataFrame) -> None:
        if batches_since_merge := int(batch_id) % self.merge_every:
            self._table.hold(batch_id, edits, slot=batches_since_merge - 1)
        else:
            self._table.merge(batch_id, edits)


@dataclass(frozen=True)
class LiveConsentStream(StreamJob):
    """Filters accelerometer events by consent as of their arrival time. Decisions are final.

    Updates are logged with their arrival time rather than merged, so the update feed can safely
    run ahead of the accelerometer feed. It must not lag behind it.

    The log is a ring buffer of ``fold_every`` partitions. After each cycle, updates that no future
    event can precede are compacted to one record per email. A batch therefore reads one compacted
    snapshot and at most one cycle of the log, however long the stream has run. It never overwrites
    data needed for a retry.
    """

    customers: DataFrame
    fold_every: int = 8

    def start(self, every: str | None = None) -> list[StreamingQuery]:
        events = self._arrivals("accelerometer")
        # Omit the source options so that batch size limits cannot delay updates.
        updates = read_table_stream(self.spark, self.inbox, "customer_updates")
        combined = union_all(events.filter(axes_in_range(self.settings)), updates)
        return [
            for_each_batch(combined, self.output_dir, self._gate, every, stateful=False)
        ]

    def read(self) -> DataFrame:
        schema = (
            "user_email string, event_ts timestamp, x double, y double, z double, "
            "received_epoch bigint, serial_number string"
        )
        return read_partitions(
            self.spark, f"{self.output_dir}/released", schema, "batch"
        )

    def known_edits(self, batch_id: int) -> DataFrame:
        """Return the logged updates visible to ``batch_id``, which must be the latest batch."""
        cycle, slot = divmod(batch_id, self.fold_every)
        schema = TABLE_SCHEMAS["customer_updates"]
        slots = {"folds": [cycle % 2] if cycle else [], "edits": range(slot + 1)}
        return union_all(
            *(
                read_partitions(
                    self.spark, f"{self.output_dir}/{name}", schema, "slot", values
                )
                for name, values in slots.items()
            )
        )

    def _gate(self, batch_id: str, batch_df: DataFrame) -> None:
        cycle, slot = divmod(int(batch_id), self.fold_every)
        is_update = isnotnull("update_id")
        updates = batch_df.filter(is_update).select(
            "update_id", *CUSTOMERS.columns, "received_epoch"
        )
        store(updates.hint("rebalance"), f"{self.output_dir}/edits/slot={slot}")
        update_log = self.known_edits(int(batch_id))
        events = batch_df.filter(~is_update).select(
            *ACCELEROMETER.columns, "received_epoch"
        )
        records = union_customer_records(self.customers, update_log)
        senders_path = f"{self.output_dir}/senders"
        consented_events = release_as_of_arrival_time(
            events, records, self.settings, senders_path
        )
        store(consented_events, f"{self.output_dir}/released/batch={batch_id}")
        if slot == self.fold_every - 1:
            compacted = compact_updates(
                update_log, until=events.agg(F.max("received_epoch")).first()[0]
            )
            store(
                compacted.hint("rebalance"),
                f"{self.output_dir}/folds/slot={(cycle + 1) % 2}",
            )
