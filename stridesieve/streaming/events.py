"""Streaming jobs that validate accelerometer events against a static customer table."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnotnull,
    lit,
    monotonically_increasing_id,
    unix_seconds,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from stridesieve.analytics.motion import SESSION_GAP_SECONDS, with_session_bounds
from stridesieve.functions.rules import axes_in_range, axis_rejection_reason
from stridesieve.functions.times import instant, utc_period, to_exact_epoch
from stridesieve.operators.alignment import get_user_devices
from stridesieve.operators.consent import (
    USER_KEY,
    earliest_consents,
    add_consent_verdict,
    release,
)
from stridesieve.operators.normalize import normalize_readings
from stridesieve.operators.projection import min_row_per_key, union_all
from stridesieve.operators.skew import fits_broadcast, detect_hot_keys
from stridesieve.operators.timeline import merge_spans, sessionize
from stridesieve.schemas import AXES, DISTANCE
from stridesieve.sources import folders
from stridesieve.sources.stored_table import StoredTable
from stridesieve.sources.tables import read_partitions, store
from stridesieve.streaming.job import StreamJob
from stridesieve.streaming.runtime import (
    MAX_DELAY_SECONDS,
    WATERMARK,
    start_append_stream,
    deduplicate_stream,
    for_each_batch,
    is_on_time,
)

AXES_SCHEMA = "x double, y double, z double"


@dataclass(frozen=True)
class EventStreamJob(StreamJob):
    """Base class for jobs that consume events from ``<inbox>/accelerometer``.

    Enable ``flood_guard`` if a single batch may contain millions of duplicates of the same row.
    """

    customers: DataFrame
    flood_guard: bool = False

    def _events(self) -> DataFrame:
        events = self._arrivals("accelerometer")
        return events.withColumn("event_ts", instant("event_epoch"))

    def _first_copies(self, rows: DataFrame, *keys: str) -> DataFrame:
        return deduplicate_stream(rows, "event_ts", keys, self.flood_guard)

    def _sound(self) -> DataFrame:
        return self._events().filter(
            is_on_time("event_ts") & axes_in_range(self.settings)
        )

    def _admitted(self) -> DataFrame:
        """Return on-time, in-range, consented events, including duplicates."""
        consents = earliest_consents(self.customers, self.settings)
        return release(self._sound(), consents, settings=self.settings)


class ValidatedStream(EventStreamJob):
    """Appends valid, deduplicated events to ``validated``, keeping the first to arrive.

    Rows rejected as ``late``, ``future`` or ``untimed`` are quarantined in ``set_aside`` with that
    reason.
    """

    def start(self, every: str | None = None) -> list[StreamingQuery]:
        consented_events = self._admitted().select("user_email", "event_ts", *AXES)
        validated = self._first_copies(consented_events, "user_email")
        reason = expr("""CASE WHEN event_ts IS NULL THEN 'untimed'
                    WHEN event_epoch > received_epoch THEN 'future' ELSE 'late' END""")
        rejected = self._events().filter(~is_on_time("event_ts").eqNullSafe(True))
        return [
            start_append_stream(validated, self.output_dir, "validated", every),
            start_append_stream(
                rejected.withColumn("reason", reason),
                self.output_dir,
                "set_aside",
                every,
            ),
        ]

    def read(self) -> DataFrame:
        reader = self.spark.read.schema(
            f"user_email string, event_ts timestamp, {AXES_SCHEMA}"
        )
        return reader.parquet(f"{self.output_dir}/validated")


class CuratedStream(EventStreamJob):
    """Joins validated events to on-time ``<inbox>/step_trainer`` readings, in any arrival order.

    ``curated`` has one row per email, device, timestamp and distance, partitioned by batch. Events
    are deduplicated by keeping the first to arrive.

    Each batch is joined with itself and with the ``waiting`` buffer, which holds the last day of
    rows, as a match or duplicate may still arrive for them. A stream-stream join would keep an
    entire backlog in state, because the watermark only advances between batches. The buffer
    alternates between two slots, so a batch never overwrites data needed for a retry.

    Each job instance snapshots its customers once, to ``owners``. A new instance with the same
    output directory refreshes the snapshot.
    """

    SCHEMA = f"email string, serial_number string, event_ts timestamp, {DISTANCE} int, {AXES_SCHEMA}"
    KEY = ["event_ts", "serial_number"]

    def start(self, every: str | None = None) -> list[StreamingQuery]:
        if folders.exists(self.spark, f"{self.output_dir}/curated/_spark_metadata"):
            raise ValueError(
                f"{self.output_dir} has a file sink's log, which would hide new rows"
            )
        events = self._sound().filter("user_email IS NOT NULL")
        events = events.select("user_email", "event_ts", *AXES)
        readings = (
            normalize_readings(self._arrivals("step_trainer"), self.settings)
            .filter(is_on_time("sensor_ts") & isnotnull(to_exact_epoch("sensor_ts")))
            .filter("serial_number IS NOT NULL")
            .selectExpr("serial_number", "sensor_ts AS event_ts", DISTANCE)
        )
        combined = union_all(events, readings)
        return [
            for_each_batch(
                combined, self.output_dir, self._match, every, stateful=False
            )
        ]

    def read(self) -> DataFrame:
        return read_partitions(
            self.spark, f"{self.output_dir}/curated", self.SCHEMA, "batch"
        )

    @cached_property
    def _owners(self) -> DataFrame:
        """The user-to-device mapping, with the earliest consent if consent is enforced."""
        owners = get_user_devices(self.customers)
        if self.settings.enforce_consent:
            owners = owners.join(
                earliest_consents(self.customers, self.settings), USER_KEY
            )
        return store(owners, f"{self.output_dir}/owners")

    def _match(self, batch_id: str, batch_df: DataFrame) -> None:
        spark = self.spark
        buffer_dir = f"{self.output_dir}/waiting"
        slot = int(batch_id) % 2
        marker = folders.read_marker(spark, f"{buffer_dir}/slot={1 - slot}/_latest")
        max_epochs = json.loads(marker) if marker else {}
        buffered = read_partitions(spark, buffer_dir, self.SCHEMA, "slot", [1 - slot])

        feed = expr("if(user_email IS NULL, 'readings', 'events')")
        max_epoch = F.max(unix_seconds("event_ts"))
        feed_stats = batch_df.groupBy(feed).agg(max_epoch, F.count("*")).collect()
        event_count = sum(count for name, _, count in feed_stats if name == "events")
        hot_keys = detect_hot_keys(
            batch_df.filter("user_email IS NOT NULL"), USER_KEY, row_count=event_count
        )

        events, readings = self._open_rows(
            buffered, batch_df, max_epochs, hot_keys, broadcast=True
        )
        readings = readings.withColumnRenamed("is_new", "is_new_reading")
        matches = events.join(readings.hint("merge"), self.KEY).filter(
            "is_new OR is_new_reading"
        )
        store(
            matches.select(*buffered.columns),
            f"{self.output_dir}/curated/batch={batch_id}",
        )

        for name, epoch, _ in feed_stats:
            max_epochs[name] = max(epoch, max_epochs.get(name, epoch))
        unexpired = union_all(
            *self._open_rows(buffered, batch_df, max_epochs, hot_keys, broadcast=False)
        )
        store(
            unexpired.select(*buffered.columns).hint("rebalance"),
            f"{buffer_dir}/slot={slot}",
        )
        folders.write_note(
            spark, f"{buffer_dir}/slot={slot}/_latest", json.dumps(max_epochs)
        )

    def _open_rows(
        self,
        buffered: DataFrame,
        batch_df: DataFrame,
        max_epochs: Mapping[str, int],
        hot_keys: Sequence[DataFrame | None],
        broadcast: bool,
    ) -> tuple[DataFrame, DataFrame]:
        """Return the unexpired consented events and the unexpired readings, both deduplicated.

        ``is_new`` marks rows that were not already buffered. A row expires once ``max_epochs`` is
        at least ``MAX_DELAY_SECONDS`` past its event time for both feeds.
        """
        if len(max_epochs) == 2:
            is_unexpired = (
                unix_seconds("event_ts") > min(max_epochs.values()) - MAX_DELAY_SECONDS
            )
            buffered = buffered.filter(is_unexpired)
            batch_df = batch_df.filter(is_unexpired)
        batch_df = batch_df.withColumn("is_new", lit(True))
        valid_events = batch_df.filter("user_email IS NOT NULL").drop(
            "serial_number", DISTANCE
        )
        valid_events = valid_events.withColumn(
            "position", monotonically_increasing_id()
        )
        owners = self._owners
        # Consent adds just one number per row, so owners is broadcastable if the device mapping is.
        if broadcast and fits_broadcast(get_user_devices(self.customers)):
            owners, hot_keys = F.broadcast(owners), [None]
        # The consent join adds the devices; if consent isn't enforced, join them separately.
        device_lookups = [] if self.settings.enforce_consent else [owners]
        enriched_events = release(
            valid_events.withColumn("event_epoch", unix_seconds("event_ts")),
            owners,
            *device_lookups,
            settings=self.settings,
            broadcast=broadcast,
            known_hot=hot_keys,
        ).withColumnRenamed("user_email", "email")
        events = union_all(buffered.filter("email IS NOT NULL"), enriched_events)
        readings = union_all(
            buffered.filter("email IS NULL"), batch_df.filter("user_email IS NULL")
        )
        return self._firsts(events, "email", "position", *AXES), self._firsts(
            readings, DISTANCE
        )

    def _firsts(self, rows: DataFrame, key: str, *order: str) -> DataFrame:
        """Deduplicate using the join's shuffle, or before it if ``flood_guard`` is enabled."""
        partitioned = rows if self.flood_guard else rows.repartition(*self.KEY)
        return min_row_per_key(partitioned, [*self.KEY, key], ["is_new", *order])


class HourlyQualityStream(EventStreamJob):
    """Counts the on-time rows that pass or fail each quality check, per UTC hour of event time."""

    COUNTS = {
        "total_rows": "true",
        "null_axis_rows": "verdict = 'null_axis'",
        "out_of_range_rows": "verdict = 'out_of_range'",
        "no_consent_rows": "verdict = 'no_consent'",
        "pre_consent_rows": "verdict = 'pre_consent'",
        "passed_rows": "verdict = 'kept'",
    }

    def start(self, every: str | None = None) -> list[StreamingQuery]:
        on_time = self._events().filter(is_on_time("event_ts"))
        checked = on_time.withColumn("verdict", axis_rejection_reason(self.settings))
        hourly_counts = (
            add_consent_verdict(checked, self.customers, self.settings)
            .withWatermark("event_ts", WATERMARK)
            .groupBy(window("event_ts", "1 hour"))
            .agg(
                *(
                    expr(f"count_if({cond}) AS {name}")
                    for name, cond in self.COUNTS.items()
                )
            )
            .selectExpr("window.start AS hour_start", *self.COUNTS)
            .withColumn("month_start", utc_period("hour_start"))
        )
        return [for_each_batch(hourly_counts, self.output_dir, self._upsert, every)]

    def read(self) -> DataFrame:
        return self._table.read().drop("month_start")

    @property
    def _table(self) -> StoredTable:
        counts_ddl = ", ".join(f"{name} bigint" for name in self.COUNTS)
        schema = f"hour_start timestamp, {counts_ddl}, month_start date"
        return StoredTable(
            self.spark, f"{self.output_dir}/hours", schema, "month_start"
        )

    def _upsert(self, batch_id: str, batch_df: DataFrame) -> None:
        table = self._table
        if table.begin(batch_id):
            months = table.partitions_of(batch_df)
            # Counts never decrease, so the maximum is the latest value.
            by_hour = union_all(table.read(months), batch_df).groupBy(
                "hour_start", "month_start"
            )
            table.commit(
                batch_id, by_hour.agg(*(F.max(c).alias(c) for c in self.COUNTS)), months
            )


class SessionStream(EventStreamJob):
    """Maintains each user's recording sessions, including those still open.

    Sessions that a delayed event could still extend or merge stay in the ``open`` partition, which
    each batch rewrites. The rest move permanently to a partition for the batch that closed them.
    """

    def start(self, every: str | None = None) -> list[StreamingQuery]:
        consented_events = self._admitted().select("user_email", "event_ts")
        deduplicated = self._first_copies(consented_events, "user_email")
        return [for_each_batch(deduplicated, self.output_dir, self._extend, every)]

    def read(self) -> DataFrame:
        return with_session_bounds(self._table.read(), "event_count")

    @property
    def _table(self) -> StoredTable:
        schema = (
            "user_email string, first_epoch bigint, last_epoch bigint, event_count bigint, "
            "state string"
        )
        return StoredTable(self.spark, f"{self.output_dir}/sessions", schema, "state")

    def _extend(self, batch_id: str, events: DataFrame) -> None:
        table, gap = self._table, SESSION_GAP_SECONDS
        if not table.begin(batch_id):
            return
        count = F.sum("event_count").alias("event_count")
        events = events.selectExpr(
            "user_email", "unix_seconds(event_ts) AS epoch", "1 AS event_count"
        )
        open_sessions = table.read(["open"]).drop("state")
        max_stored_epoch, max_batch_epoch = (
            union_all(open_sessions, events)
            .agg(F.max("last_epoch"), F.max("epoch"))
            .first()
        )
        if max_batch_epoch is None:
            return

        # New sessions starting at least one gap after all stored ones can't merge with them, so
        # each gets its own subkey. The rest share one group per user and fall within the maximum
        # delay of each other, which limits the group to a few hundred sessions.
        new_sessions = sessionize(events, "user_email", "epoch", gap, count)
        is_disjoint = col("first_epoch") - gap >= lit(max_stored_epoch).cast("long")
        subkey = when(coalesce(is_disjoint, lit(True)), col("first_epoch")).alias(
            "lane"
        )
        merged = merge_spans(
            union_all(open_sessions, new_sessions), ["user_email", subkey], gap, count
        )

        closed_partition = f"closed-{batch_id}"
        is_open = col("last_epoch") + gap > max_batch_epoch - MAX_DELAY_SECONDS
        merged = merged.drop("lane").withColumn(
            "state", when(is_open, "open").otherwise(closed_partition)
        )
        table.commit(batch_id, merged, ["open", closed_partition])
