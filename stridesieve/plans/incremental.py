"""Incremental updates to the validated and curated tables, one delivery at a time.

Both tables are partitioned by the UTC day of event time, or by a longer ``period``. A delivery
writes only the partitions it has rows for, once each. Only the delivered keys are merged or
rejoined: as long as they are few enough to broadcast, the partition's other rows are copied without
a shuffle. The first delivery fixes a table's partition period, and any other period is rejected.
The customer records must also stay the same for the lifetime of the table.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    from_json,
    lit,
    pmod,
    trunc,
    when,
    xxhash64,
)

from stridesieve.functions.rules import axes_in_range
from stridesieve.functions.times import instant, utc_period, to_exact_epoch
from stridesieve.operators.alignment import curate
from stridesieve.operators.consent import USER_KEY, earliest_consents, release
from stridesieve.operators.projection import min_row_per_key, union_all
from stridesieve.operators.skew import DeferredDedup, estimated_bytes, fits_broadcast
from stridesieve.operators.validation import select_timestamped_readings
from stridesieve.schemas import ACCELEROMETER, AXES, CURATED_SCHEMA, DISTANCE
from stridesieve.settings import DEFAULTS, Settings
from stridesieve.sources import folders
from stridesieve.sources.scratch import materialize
from stridesieve.sources.stored_table import CommitLog
from stridesieve.sources.tables import (
    rebalance_for_write,
    list_partition_values,
    read_partitions,
    write_partitioned,
    write_partitions,
)

PERIOD = "period_start"
PERIOD_DAYS = {"day": 1, "week": 7, "month": 30}
MIN_PERIOD_BYTES = 1 << 20
ROWS_PER_FILE = 4_000_000
EVENT_KEY = ["event_ts", "user_email", PERIOD]
VALIDATED_SCHEMA = (
    "user_email string, event_ts timestamp, x double, y double, z double, copies bigint, "
    f"last_delivery string, {PERIOD} date"
)
KEPT_SCHEMA = (
    f"{ACCELEROMETER.ddl}, serial_number string, {DISTANCE} int, event_ts timestamp, "
    f"feed string, {PERIOD} date, month_start date, delivery string"
)


def choose_partition_period(*feeds: DataFrame) -> str:
    """Return the shortest period over which the archived feeds average ``MIN_PERIOD_BYTES`` or more.

    Opening a smaller partition costs more than copying its rows would.
    """
    arrival_times = union_all(*(feed.select("received_epoch") for feed in feeds))
    min_epoch, max_epoch = arrival_times.agg(
        F.min("received_epoch"), F.max("received_epoch")
    ).first()
    daily_bytes = sum(map(estimated_bytes, feeds)) / (
        ((max_epoch or 0) - (min_epoch or 0)) // 86_400 + 1
    )
    candidates = (
        name
        for name, days in PERIOD_DAYS.items()
        if days * daily_bytes >= MIN_PERIOD_BYTES
    )
    return next(candidates, "month")


class IncrementalValidatedTable:
    """Valid events deduplicated by user and timestamp, with a count of the in-range ``copies`` seen.

    Each delivery is validated, written to ``<path>/staged`` and then merged into ``<path>/data``.
    Each row records the last delivery merged into it, so an interrupted merge is safe to retry.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        settings: Settings = DEFAULTS,
        period: str = "day",
    ):
        self.spark = spark
        self.settings = settings
        self.period = period
        self.ledger = CommitLog(spark, f"{path}/applied")
        self._path = path
        self._data = f"{path}/data"
        self._staged = f"{path}/staged"

    def read(self) -> DataFrame:
        """Return the valid events from all deliveries so far."""
        return self._stored().drop("last_delivery", PERIOD)

    def merged_deliveries(self) -> list[str]:
        return self.ledger.names()

    def merge(self, delivery_id: str, events: DataFrame, customers: DataFrame) -> None:
        """Validate and merge a delivery, skipping it if it was already merged.

        A later duplicate replaces the stored axis values only if it sorts lower, so the result
        doesn't depend on how the input is split into deliveries.
        """
        _ensure_period_matches(self.spark, self._path, self.period)
        self._merge_staged()
        if delivery_id not in self.ledger:
            self._stage(delivery_id, events, customers)
            self._merge_staged()

    def _stage(self, delivery_id: str, events: DataFrame, customers: DataFrame) -> None:
        settings = self.settings
        prepared = _prepare_events(
            events.select(*ACCELEROMETER.columns), settings, self.period
        )
        counted = prepared.withColumn("copies", lit(1))
        dedup = DeferredDedup(
            counted, ["event_epoch", *EVENT_KEY], AXES, counts=["copies"]
        )
        valid = release(
            dedup, earliest_consents(customers, settings), settings=settings
        )
        valid = valid.drop("event_epoch").withColumn("last_delivery", lit(delivery_id))
        existing_periods = list_partition_values(self.spark, self._data, PERIOD)
        flagged = valid.withColumn("is_late", _period_filter(existing_periods))
        row_counts = _period_sizes(write_partitioned(flagged, self._staged, "is_late"))
        manifest = [
            delivery_id,
            row_counts,
            sorted(existing_periods & row_counts.keys()),
        ]
        folders.write_note(self.spark, f"{self._staged}/_change", json.dumps(manifest))

    def _merge_staged(self) -> None:
        marker = folders.read_marker(self.spark, f"{self._staged}/_change")
        delivery_id, row_counts, late_periods = (
            json.loads(marker) if marker else (None, {}, [])
        )
        if delivery_id is None or delivery_id in self.ledger:
            return
        self._finish_swaps(late_periods)
        new_events, late_events = (
            read_partitions(
                self.spark, self._staged, VALIDATED_SCHEMA, "is_late", [value]
            )
            for value in ("false", "true")
        )
        stored = self._stored(late_periods)
        late_keys = late_events.select(*EVENT_KEY)
        matched = stored.join(late_keys, EVENT_KEY, "left_semi").withColumn(
            "is_stored", lit(True)
        )
        is_merged = col("is_stored") & (col("last_delivery") == delivery_id)
        copy_count = coalesce(F.max(when(is_merged, col("copies"))), F.sum("copies"))
        merged = min_row_per_key(
            union_all(matched, late_events), EVENT_KEY, AXES, copy_count.alias("copies")
        )
        changed = union_all(
            new_events, merged.withColumn("last_delivery", lit(delivery_id))
        )
        unchanged = stored.join(late_keys, EVENT_KEY, "left_anti")
        write_partitions(
            union_all(_repartition_for_write(changed, row_counts), unchanged),
            self._data,
            [PERIOD],
        )
        self.ledger.add(delivery_id)

    def _finish_swaps(self, periods: Iterable[str]) -> None:
        """Move staged partitions into place if a run was interrupted after Spark deleted the old ones."""
        for period in set(periods) - list_partition_values(
            self.spark, self._data, PERIOD
        ):
            partition_dir = f"{PERIOD}={period}"
            staged_paths = folders.glob_paths(
                self.spark, f"{self._data}/.spark-staging-*/{partition_dir}"
            )
            if len(staged_paths) != 1:
                raise FileNotFoundError(f"{self._data}/{partition_dir} is missing")
            folders.move(self.spark, staged_paths[0], f"{self._data}/{partition_dir}")

    def _stored(self, periods: Iterable[str] | None = None) -> DataFrame:
        return read_partitions(
            self.spark, self._data, VALIDATED_SCHEMA, PERIOD, periods
        )


class IncrementalCuratedTable:
    """A curated table over all deliveries, joining events and readings however far apart they arrive.

    Consented events and timestamped readings are retained under ``<path>/kept``, partitioned by
    month and delivery. Retained rows that share a timestamp with a delivery are rejoined into
    ``<path>/curated``. If an interrupted delivery is retried, its partitions are rebuilt from all
    retained rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        settings: Settings = DEFAULTS,
        period: str = "day",
    ):
        settings.require_event_keys()
        if settings.alignment != "exact":
            raise ValueError("only exact alignment can be maintained period by period")
        self.spark = spark
        self.settings = settings
        self.period = period
        self.ledger = CommitLog(spark, f"{path}/applied")
        self._path = path
        self._curated = f"{path}/curated"
        self._kept = f"{path}/kept"
        self._periods_note = f"{path}/_kept_periods"

    def read(self) -> DataFrame:
        """Return the curated rows from all deliveries so far."""
        return self._stored().drop(PERIOD)

    def merge(
        self,
        delivery_id: str,
        events: DataFrame,
        readings: DataFrame,
        customers: DataFrame,
    ) -> None:
        """Merge a delivery of both sensor feeds, skipping it if it was already merged."""
        _ensure_period_matches(self.spark, self._path, self.period)
        if delivery_id in self.ledger:
            return
        is_retry = bool(self._months_of(delivery_id))
        existing_periods = self._kept_periods()
        # Clear the marker while adding rows, so a failure can't leave it with a stale period list.
        folders.write_note(self.spark, self._periods_note)
        self._keep(delivery_id, events, readings, customers)
        months = self._months_of(delivery_id)
        kept = read_partitions(
            self.spark, self._kept, KEPT_SCHEMA, "month_start", months
        )
        incoming = kept.filter(col("delivery") == delivery_id)
        row_counts = _period_sizes(incoming)
        periods = sorted(existing_periods | row_counts.keys())
        folders.write_note(self.spark, self._periods_note, json.dumps(periods))

        late_periods = sorted(existing_periods & row_counts.keys())
        if not late_periods:
            output = _repartition_for_write(
                self._match(incoming, customers), row_counts
            )
        elif is_retry:
            affected_rows = kept.filter(_period_filter(row_counts))
            output = _repartition_for_write(
                self._match(affected_rows, customers), _period_sizes(affected_rows)
            )
        else:
            # Unlike device or user keys, timestamp cardinality doesn't grow with the customer count.
            late_rows = incoming.filter(
                _period_filter(late_periods) & to_exact_epoch("event_ts").isNotNull()
            )
            late_timestamps = materialize(
                late_rows.select("event_ts").distinct(), "late-seconds"
            )
            existing_rows = kept.filter(
                _period_filter(late_periods) & (col("delivery") != delivery_id)
            )
            # Materialize because the join scans each feed twice, first to detect hot keys.
            candidates = materialize(
                existing_rows.join(late_timestamps, "event_ts", "left_semi"), "partners"
            )
            unchanged = self._stored(late_periods).join(
                late_timestamps, "event_ts", "left_anti"
            )
            matched = self._match(union_all(incoming, candidates), customers)
            output = union_all(_repartition_for_write(matched, row_counts), unchanged)
        write_partitions(output, self._curated, [PERIOD], ["serial_number", "event_ts"])
        self.ledger.add(delivery_id)

    def _keep(
        self,
        delivery_id: str,
        events: DataFrame,
        readings: DataFrame,
        customers: DataFrame,
    ) -> None:
        """Retain the rows that could ever match, sorted so that readers can skip other periods."""
        settings = self.settings
        prepared = _prepare_events(
            events.select(*ACCELEROMETER.columns), settings, self.period
        )
        consents = _get_consents_for_events(events, customers, settings)
        consented = release(prepared, consents, settings=settings)
        timestamped = select_timestamped_readings(readings, settings).withColumnRenamed(
            "sensor_ts", "event_ts"
        )
        timestamped = timestamped.withColumn(
            PERIOD, utc_period("event_ts", self.period)
        )
        combined = union_all(
            consented.withColumn("feed", lit("events")),
            timestamped.withColumn("feed", lit("readings")),
        ).withColumn("month_start", trunc(PERIOD, "month"))
        output = rebalance_for_write(combined, "month_start").withColumn(
            "delivery", lit(delivery_id)
        )
        write_partitions(
            output, self._kept, ["month_start", "delivery"], [PERIOD, "feed"]
        )

    def _match(self, kept: DataFrame, customers: DataFrame) -> DataFrame:
        events = kept.filter("feed = 'events'").select(*ACCELEROMETER.columns)
        readings = kept.filter("feed = 'readings'")
        readings = readings.selectExpr(
            "serial_number", "event_ts AS sensor_ts", DISTANCE
        )
        curated = curate(events, customers, readings, self.settings, broadcast=False)
        return curated.withColumn(PERIOD, utc_period("event_ts", self.period))

    def _kept_periods(self) -> set[str]:
        """Return the periods with retained rows, scanning only if the marker is missing or empty."""
        if marker := folders.read_marker(self.spark, self._periods_note):
            return set(json.loads(marker))
        kept = read_partitions(self.spark, self._kept, KEPT_SCHEMA, "month_start")
        return set(_period_sizes(kept))

    def _months_of(self, delivery_id: str) -> list[str]:
        partition_paths = folders.glob_paths(
            self.spark, f"{self._kept}/month_start=*/delivery={delivery_id}"
        )
        return [
            path.split("/")[-2].removeprefix("month_start=") for path in partition_paths
        ]

    def _stored(self, periods: Iterable[str] | None = None) -> DataFrame:
        schema = f"{CURATED_SCHEMA}, {PERIOD} date"
        return read_partitions(self.spark, self._curated, schema, PERIOD, periods)


def _ensure_period_matches(spark: SparkSession, path: str, period: str) -> None:
    """Record a new table's partition period, or raise if it differs from the recorded one.

    With a different period, late rows would not match their stored duplicates.
    """
    recorded_period = folders.read_marker(spark, f"{path}/_period")
    if recorded_period is None:
        folders.write_note(spark, f"{path}/_period", period)
    elif recorded_period != period:
        raise ValueError(f"{path} is partitioned by {recorded_period}, not by {period}")


def _get_consents_for_events(
    events: DataFrame, customers: DataFrame, settings: Settings
) -> DataFrame:
    """Return the earliest consents of the users in ``events``, to avoid broadcasting all consents.

    Consents too large to broadcast are returned unfiltered: the later join with the events drops
    the other users without an extra scan of the events.
    """
    consents = earliest_consents(customers, settings)
    if not fits_broadcast(consents):
        return consents.hint("merge")
    return consents.join(
        events.select(*USER_KEY).distinct().hint("merge"), USER_KEY, "left_semi"
    )


def _prepare_events(events: DataFrame, settings: Settings, period: str) -> DataFrame:
    """Keep in-range events with a valid timestamp, adding the ``event_ts`` and period columns."""
    timestamped = events.withColumn("event_ts", instant("event_epoch")).filter(
        "event_ts IS NOT NULL"
    )
    return timestamped.filter(axes_in_range(settings)).withColumn(
        PERIOD, utc_period("event_ts", period)
    )


def _period_sizes(rows: DataFrame) -> Counter[str]:
    return Counter(
        {str(period): count for period, count in rows.groupBy(PERIOD).count().collect()}
    )


def _repartition_for_write(rows: DataFrame, row_counts: Mapping[str, int]) -> DataFrame:
    """Split large periods across files, and spread small ones across tasks to open files in parallel."""
    file_counts = {
        period: -(-count // ROWS_PER_FILE) for period, count in row_counts.items()
    }
    file_count_map = from_json(lit(json.dumps(file_counts)), "map<string, int>")
    file_index = pmod(xxhash64("event_ts"), file_count_map[col(PERIOD).cast("string")])
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = (
        sum(file_counts.values())
        - len(file_counts)
        + min(len(file_counts), parallelism)
    )
    return rows.repartition(max(num_partitions, 1), PERIOD, file_index)


def _period_filter(periods: Iterable[str]) -> Column:
    date_literals = ", ".join(f"DATE '{period}'" for period in periods)
    return expr(f"{PERIOD} IN ({date_literals})") if date_literals else lit(False)
