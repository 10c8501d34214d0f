"""Inactivity monitoring for step trainer devices."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lead
from pyspark.sql.streaming import StreamingQuery

from stridesieve.functions.times import DAY, floor_to, instant
from stridesieve.operators.projection import union_all
from stridesieve.sources.stored_table import StoredTable
from stridesieve.streaming.job import StreamJob
from stridesieve.streaming.runtime import for_each_batch


@dataclass(frozen=True)
class DeviceInactivityStream(StreamJob):
    """Opens an alert when a device exceeds the inactivity timeout and closes it when data resumes.

    The current time is the latest arrival in ``<inbox>/step_trainer``, not wall-clock time, so
    replays produce the same alerts. Each device's last-seen time is stored in the ``active`` or
    ``silent`` partition; closed alerts move to a partition for the batch that closed them. Each
    batch rewrites one row per device, so an hourly or daily trigger is recommended.
    """

    max_silence_seconds: int = 30 * DAY

    def start(self, every: str | None = None) -> list[StreamingQuery]:
        readings = self._arrivals("step_trainer")
        heartbeats = readings.selectExpr("serial_number", "received_epoch AS seen")
        return [for_each_batch(heartbeats, self.output_dir, self._observe, every)]

    def read(self) -> DataFrame:
        """Return one row per alert; ``resumed_ts`` is null while the device is still inactive."""
        return (
            self._table.read()
            .filter("state != 'active'")
            .select(
                "serial_number",
                instant("seen").alias("last_seen_ts"),
                instant("resumed").alias("resumed_ts"),
            )
        )

    @property
    def _table(self) -> StoredTable:
        schema = "serial_number string, seen bigint, resumed bigint, state string"
        return StoredTable(self.spark, f"{self.output_dir}/alerts", schema, "state")

    def _observe(self, batch_id: str, heartbeats: DataFrame) -> None:
        table = self._table
        timeout = self.max_silence_seconds
        if not table.begin(batch_id):
            return
        open_partitions = ["active", "silent"]
        closed_partition = f"closed-{batch_id}"
        heartbeats = union_all(
            table.read(open_partitions).select(*heartbeats.columns), heartbeats
        )
        latest_epoch = heartbeats.select(F.max("seen")).scalar()

        # Gaps within a timeout-sized bucket can't exceed the timeout, so its min and max suffice.
        buckets = (
            heartbeats.filter("serial_number IS NOT NULL")
            .groupBy("serial_number", floor_to("seen", timeout).alias("span"))
            .agg(F.min("seen").alias("first_seen"), F.max("seen").alias("seen"))
        )
        next_seen = lead("first_seen").over(
            Window.partitionBy("serial_number").orderBy("span")
        )
        state = expr(
            f"""CASE WHEN resumed - seen > {timeout} THEN '{closed_partition}'
                     WHEN resumed IS NULL THEN if(now - seen > {timeout}, 'silent', 'active') END"""
        )
        gaps = buckets.withColumn("resumed", next_seen).withColumn("now", latest_epoch)
        gaps = gaps.withColumn("state", state)
        rows = gaps.filter("state IS NOT NULL").select(
            "serial_number", "seen", "resumed", "state"
        )
        table.commit(batch_id, rows, [*open_partitions, closed_partition])
