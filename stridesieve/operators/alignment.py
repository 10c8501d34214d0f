"""Join phone events to device readings, using customer records to map users to devices."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, spark_partition_id, timestamp_seconds

from stridesieve.functions.rules import distance_in_range, magnitude
from stridesieve.functions.times import (
    is_valid_epoch,
    instant,
    parse_date_prefix,
    to_exact_epoch,
)
from stridesieve.operators.consent import (
    USER_KEY,
    select_by_user_email,
    release_with_pairing_counts,
)
from stridesieve.operators.projection import count_duplicates, expand_duplicates
from stridesieve.operators.skew import detect_hot_keys, lookup_join, salted_join
from stridesieve.operators.timeline import join_nearest_neighbours
from stridesieve.operators.validation import (
    filter_valid_axes,
    select_timestamped_readings,
    valid_events,
)
from stridesieve.schemas import AXES, DISTANCE
from stridesieve.settings import DEFAULTS, Settings

MATCH_KEY = ["event_epoch", "serial_number"]
DEVICE_TIMESTAMP_KEY = ["event_ts", "serial_number"]


def get_user_devices(customers: DataFrame) -> DataFrame:
    """Return the distinct (``user_email``, ``serial_number``) pairs in the customer records."""
    return (
        select_by_user_email(customers, "serial_number")
        .filter("serial_number IS NOT NULL")
        .distinct()
    )


def get_owner_records(customers: DataFrame) -> DataFrame:
    """Return the name, birth date and device of each customer record, keeping duplicates."""
    birth_date = parse_date_prefix("birth_day").alias("birth_day_date")
    return select_by_user_email(customers, "customer_name", birth_date, "serial_number")


def join_owners(events: DataFrame, customers: DataFrame) -> DataFrame:
    """Join events to owner details on email, producing one row per event and customer record."""
    return expand_duplicates(
        lookup_join(events, count_duplicates(get_owner_records(customers)), on=USER_KEY)
    )


def join_validated_events_to_owners(
    events: DataFrame,
    customers: DataFrame,
    owners: DataFrame,
    settings: Settings = DEFAULTS,
    broadcast: bool = True,
    by_timestamp: bool = False,
) -> DataFrame:
    """Validate events and join them to ``owners``, which has one row per customer record.

    Duplicate customer records fan out an event twice, in the consent join and the owner join. The
    combined count is stored in ``repeats``, so only events that match a reading need expanding.

    Args:
        by_timestamp: Prepare for an exact join: replace ``event_epoch`` with ``event_ts`` and allow
            deduplication to share that join's shuffle. The deduplication key must include the time.
    """
    filtered = filter_valid_axes(events, settings)
    owners = count_duplicates(owners)
    if by_timestamp:
        timestamped = filtered.rows.filter(is_valid_epoch("event_epoch"))
        timestamped = timestamped.withColumn("event_ts", instant("event_epoch"))
        filtered = replace(
            filtered,
            rows=timestamped,
            keys=[*filtered.keys, "event_ts"],
            next_join=DEVICE_TIMESTAMP_KEY,
        )
    owner_events = release_with_pairing_counts(
        filtered, customers, owners, settings=settings, broadcast=broadcast
    )
    owner_events = owner_events.drop("event_epoch") if by_timestamp else owner_events
    return owner_events.withColumn("repeats", expr("repeats * pairings")).drop(
        "pairings"
    )


def get_device_events(
    events: DataFrame, customers: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one row per valid event and distinct device of its user."""
    return valid_events(
        events, customers, get_user_devices(customers), settings=settings
    )


def readings_by_second(readings: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Key whole-second readings by ``event_epoch``. Phone timestamps are whole seconds only."""
    epoch = to_exact_epoch("sensor_ts").alias("event_epoch")
    keyed = select_timestamped_readings(readings, settings).select(
        "serial_number", epoch, DISTANCE
    )
    return keyed.filter("event_epoch IS NOT NULL")


def readings_by_instant(
    readings: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Key readings by ``event_ts`` for joining to events."""
    return select_timestamped_readings(readings, settings).withColumnRenamed(
        "sensor_ts", "event_ts"
    )


def get_min_distances(readings: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the minimum in-range distance for each device and ``event_epoch``."""
    valid_readings = readings_by_second(
        readings.filter(distance_in_range(settings)), settings
    )
    return valid_readings.groupBy(*MATCH_KEY).agg(F.min(DISTANCE).alias(DISTANCE))


def match_exactly(
    owner_events: DataFrame,
    readings: DataFrame,
    settings: Settings = DEFAULTS,
    broadcast: bool = True,
) -> DataFrame:
    """Join each event to every reading with the same ``serial_number`` and timestamp.

    The join key includes the time, so a high-volume device is already spread across partitions.
    Only heavily duplicated readings need salting. Without an ``event_epoch`` column, events are
    joined on ``event_ts``, so curated rows can be grouped or compared without another shuffle.
    """
    by_epoch = "event_epoch" in owner_events.columns
    join_keys = MATCH_KEY if by_epoch else DEVICE_TIMESTAMP_KEY
    derive_keys = partial(
        readings_by_second if by_epoch else readings_by_instant, settings=settings
    )
    (hot_keys,) = detect_hot_keys(readings, join_keys, derive_keys=derive_keys)
    return salted_join(
        derive_keys(readings),
        owner_events,
        on=join_keys,
        hot=hot_keys,
        broadcast=broadcast,
    )


def match_nearest(
    owner_events: DataFrame, readings: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Join each event to its device's nearest reading within the tolerance, adding ``sensor_ts``.

    Ties are broken by earliest reading, then by smallest distance, with nulls last.
    """
    timestamped = select_timestamped_readings(readings, settings).withColumnRenamed(
        "sensor_ts", "_at"
    )
    min_distances = timestamped.groupBy("serial_number", "_at").agg(
        F.min(DISTANCE).alias(DISTANCE)
    )
    keyed_events = owner_events.withColumn("_at", instant("event_epoch")).dropna(
        subset=["serial_number", "_at"]
    )
    neighbours = join_nearest_neighbours(
        keyed_events,
        min_distances,
        "serial_number",
        "_at",
        DISTANCE,
        settings.tolerance_seconds,
    )
    nearest = expr("if(before IS NULL OR after.gap < before.gap, after, before)")
    matched = neighbours.withColumn("nearest", nearest).filter("nearest IS NOT NULL")
    return matched.selectExpr(
        *owner_events.columns,
        "nearest.time AS sensor_ts",
        f"nearest.value AS {DISTANCE}",
    )


def match_readings(
    owner_events: DataFrame,
    readings: DataFrame,
    settings: Settings = DEFAULTS,
    broadcast: bool = True,
) -> DataFrame:
    """Match events to readings using the configured alignment mode."""
    if settings.alignment == "exact":
        return match_exactly(owner_events, readings, settings, broadcast)
    return match_nearest(owner_events, readings, settings)


def to_curated_schema(matched: DataFrame, *extra_columns: str) -> DataFrame:
    """Project matched events onto the curated table schema."""
    if "event_epoch" in matched.columns:
        matched = matched.withColumn("event_ts", timestamp_seconds("event_epoch"))
    return matched.select(
        col("user_email").alias("email"),
        "customer_name",
        "birth_day_date",
        "serial_number",
        "event_ts",
        *AXES,
        DISTANCE,
        *extra_columns,
    )


def curate(
    events: DataFrame,
    customers: DataFrame,
    readings: DataFrame,
    settings: Settings = DEFAULTS,
    broadcast: bool = True,
) -> DataFrame:
    """Build the curated table directly from the three raw tables.

    Each validated event is joined to every customer record with its email, and then to that
    record's device readings. Readings aren't validated, and duplicates on any side multiply rows.
    With ``broadcast=False``, even small tables are shuffled, and the customer join shares the
    deduplication shuffle.
    """
    return expand_duplicates(
        curate_with_counts(events, customers, readings, settings, broadcast)
    )


def curate_with_counts(
    events: DataFrame,
    customers: DataFrame,
    readings: DataFrame,
    settings: Settings = DEFAULTS,
    broadcast: bool = True,
) -> DataFrame:
    """Build the curated table, counting fan-out from duplicate customer records in ``repeats``."""
    by_timestamp = (
        settings.alignment == "exact" and "event_epoch" in settings.key_columns
    )
    owners = get_owner_records(customers)
    owner_events = join_validated_events_to_owners(
        events, customers, owners, settings, broadcast, by_timestamp
    )
    return to_curated_schema(
        match_readings(owner_events, readings, settings, broadcast), "repeats"
    )


def curate_validated(
    validated: DataFrame,
    customers: DataFrame,
    readings: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build the curated table from already validated events."""
    owner_events = lookup_join(
        validated, count_duplicates(get_owner_records(customers)), on=USER_KEY
    )
    return to_curated_schema(
        expand_duplicates(match_readings(owner_events, readings, settings))
    )


def build_curated_points(
    events: DataFrame,
    customers: DataFrame,
    readings: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build the curated signal for analysis: one point per ``email``, device and ``event_epoch``.

    Each point has the event's axes and ``magnitude`` and the minimum in-range distance at its
    timestamp. Both sides are deduplicated before the join to prevent fan-out.
    """
    distances = get_min_distances(readings, settings)
    points = get_device_events(events, customers, settings).join(distances, MATCH_KEY)
    return points.withColumnRenamed("user_email", "email").withColumn(
        "magnitude", magnitude()
    )


def sort_for_storage(curated: DataFrame) -> DataFrame:
    """Sort by device and time. A temporary tiebreaker lets a heavily skewed key span many files."""
    with_tiebreaker = curated.withColumn("_origin", spark_partition_id())
    return with_tiebreaker.orderBy("serial_number", "event_ts", "_origin").drop(
        "_origin"
    )
