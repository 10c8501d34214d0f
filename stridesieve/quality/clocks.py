"""Detect and correct device UTC offsets and clock skew, using phone events as the reference."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    expr,
    isnotnull,
    lit,
    pmod,
    sequence,
    timestamp_micros,
    unix_micros,
    when,
)

from stridesieve.functions.rules import magnitude
from stridesieve.functions.times import (
    HOUR,
    MICROS,
    MINUTE,
    parse_device_timestamp,
    floor_to,
    is_valid_epoch,
    lacks_zone,
)
from stridesieve.operators.alignment import (
    MATCH_KEY,
    to_curated_schema,
    get_device_events,
    get_user_devices,
    get_min_distances,
    match_exactly,
    join_validated_events_to_owners,
    get_owner_records,
    readings_by_second,
)
from stridesieve.operators.consent import USER_KEY, select_by_user_email
from stridesieve.operators.projection import (
    with_column_no_pushdown,
    expand_duplicates,
    min_row_per_key,
)
from stridesieve.operators.skew import lookup_join
from stridesieve.schemas import DISTANCE
from stridesieve.settings import DEFAULTS, Settings
from stridesieve.sources.scratch import materialize

# UTC offsets in seconds: every half hour from -12:00 to +14:00.
ZONE_OFFSETS = range(-12 * HOUR, 14 * HOUR + 1, 30 * MINUTE)
CORRELATION_TOLERANCE = 1e-9

USER_DEVICE_KEYS = ["user_email", "serial_number"]


def join_at_lags(events: DataFrame, readings: DataFrame, lags: range) -> DataFrame:
    """Join each event to its device's readings ``lag`` seconds later, for each lag in ``lags``.

    Both inputs need ``serial_number`` and ``event_epoch``, and readings must be unique on that key.
    Each reading is replicated to the one or two time buckets that can contain matching events,
    rather than once per lag. The join key also includes time modulo the lag step, which limits
    each event to ``3 * len(lags)`` candidate readings. Adds a ``lag`` column.
    """
    bucket_width = 2 * len(lags) * lags.step
    reading_epoch = col("_clock")
    buckets = sequence(
        floor_to(reading_epoch - lags[-1], bucket_width),
        floor_to(reading_epoch - lags[0], bucket_width),
        lit(bucket_width),
    )
    bucketed_readings = (
        readings.withColumnRenamed("event_epoch", "_clock")
        .withColumn("_phase", pmod(reading_epoch - lags[0], lags.step))
        .withColumn("_stretch", explode(buckets))
    )
    bucketed_events = events.withColumns(
        {
            "_stretch": floor_to("event_epoch", bucket_width),
            "_phase": pmod("event_epoch", lags.step),
        }
    )
    pairs = bucketed_events.join(
        bucketed_readings, ["_stretch", "_phase", "serial_number"]
    )
    pairs = pairs.withColumn("lag", reading_epoch - col("event_epoch"))
    return pairs.filter(col("lag").between(lags[0], lags[-1])).drop(
        "_clock", "_stretch", "_phase"
    )


def zone_offsets(
    events: DataFrame,
    customers: DataFrame,
    readings: DataFrame,
    default_minutes: int = 660,
) -> DataFrame:
    """Infer the UTC offset at which the most naive timestamps of each device match owner events.

    Ties are broken by distance from the default, then by the lower offset. ``default_matches`` is
    the number of timestamps that match at the default offset.
    """
    phone_events = events.filter(is_valid_epoch("event_epoch")).select(
        "user_email", "event_epoch"
    )
    event_keys = (
        lookup_join(phone_events, get_user_devices(customers), on=USER_KEY)
        .select(*MATCH_KEY)
        .distinct()
    )
    naive_readings = readings.filter(lacks_zone("sensor_reading_time"))
    reading_keys = (
        readings_by_second(naive_readings, Settings(device_zone="UTC"))
        .select(*MATCH_KEY)
        .distinct()
    )
    pairs = join_at_lags(event_keys, reading_keys, ZONE_OFFSETS)
    match_counts = pairs.groupBy(
        "serial_number", expr(f"int(lag DIV {MINUTE}) AS minutes")
    ).count()
    sort_key = f"struct(-count, abs(minutes - {default_minutes}), minutes)"
    return match_counts.groupBy("serial_number").agg(
        expr(f"min_by(minutes, {sort_key}) AS offset_minutes"),
        expr("max(count) AS best_matches"),
        expr(f"sum(if(minutes = {default_minutes}, count, 0)) AS default_matches"),
    )


def apply_zone_offsets(
    readings: DataFrame, offsets: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add ``sensor_ts``, parsing naive timestamps with each device's inferred UTC offset.

    Devices without an offset fall back to ``settings.device_zone``.
    """
    offsets = offsets.select("serial_number", "offset_minutes")
    joined = lookup_join(readings, offsets, on=["serial_number"], how="left")
    time_col = "sensor_reading_time"
    utc_micros = unix_micros(parse_device_timestamp(time_col, "UTC"))
    corrected_ts = timestamp_micros(
        utc_micros - col("offset_minutes").cast("long") * MINUTE * MICROS
    )
    sensor_ts = when(
        isnotnull("offset_minutes") & lacks_zone(time_col), corrected_ts
    ).otherwise(parse_device_timestamp(time_col, settings.device_zone))
    return with_column_no_pushdown(joined, "sensor_ts", sensor_ts).drop(
        "offset_minutes"
    )


def curate_with_zone_correction(
    events: DataFrame,
    customers: DataFrame,
    readings: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build the curated table using each device's inferred UTC offset, added as ``offset_minutes``.

    The offset is null if none of the device's naive timestamps match an event at any offset.
    """
    offsets = zone_offsets(events, customers, readings).select(
        "serial_number", "offset_minutes"
    )
    offsets = materialize(offsets, "zone-offsets")
    owners = lookup_join(
        get_owner_records(customers), offsets, on=["serial_number"], how="left"
    )
    owner_events = join_validated_events_to_owners(
        events, customers, materialize(owners, "owners"), settings
    )
    matched = match_exactly(
        owner_events, apply_zone_offsets(readings, offsets, settings), settings
    )
    return to_curated_schema(expand_duplicates(matched), "offset_minutes")


def compute_lag_correlations(
    events: DataFrame,
    customers: DataFrame,
    readings: DataFrame,
    settings: Settings = DEFAULTS,
    max_lag: int = 5,
    min_pairs: int = 30,
) -> DataFrame:
    """Cross-correlate acceleration magnitude and distance per user, device and ``lag``.

    Returns ``pair_count`` and ``correlation``. A positive lag means the device clock is ahead.
    Lags with fewer than ``min_pairs`` pairs, or where either signal is constant, are omitted.
    """
    magnitudes = get_device_events(events, customers, settings).withColumn(
        "magnitude", magnitude()
    )
    distances = get_min_distances(readings, settings).withColumnRenamed(
        DISTANCE, "distance"
    )
    return (
        join_at_lags(magnitudes, distances, range(-max_lag, max_lag + 1))
        .groupBy(*USER_DEVICE_KEYS, "lag")
        .agg(
            expr("count(*) AS pair_count"),
            expr(
                "min(magnitude) < max(magnitude) AND min(distance) < max(distance) AS varies"
            ),
            expr(
                "try_divide(covar_pop(magnitude, distance), "
                "stddev_pop(magnitude) * stddev_pop(distance)) AS correlation"
            ),
        )
        .filter(f"varies AND pair_count >= {min_pairs}")
        .drop("varies")
    )


def estimate_clock_skews(correlations: DataFrame) -> DataFrame:
    """Return the lag with the highest correlation for each user and device.

    Ties are broken by the smallest absolute lag, then by the negative lag. ``is_confirmed`` is true
    if the lag also has more matched pairs than any other. Gait is periodic, so correlation alone
    can mistake a device worn upside down for one whose clock is off by half a stride.
    """
    user_device_window = Window.partitionBy(*USER_DEVICE_KEYS)
    pair_count_window = user_device_window.orderBy(desc("pair_count"))
    candidates = correlations.withColumns(
        {
            "highest": F.max("correlation").over(user_device_window),
            "is_confirmed": count("*").over(pair_count_window) == 1,
        }
    ).filter(col("correlation") >= col("highest") - CORRELATION_TOLERANCE)
    tie_breakers = [
        F.abs("lag").alias("size"),
        col("lag").cast("int").alias("lag_seconds"),
    ]
    best_lags = min_row_per_key(
        candidates,
        USER_DEVICE_KEYS,
        [*tie_breakers, "pair_count", "correlation", "is_confirmed"],
    )
    return best_lags.drop("size").withColumnRenamed("user_email", "email")


def curate_with_clock_correction(
    events: DataFrame,
    customers: DataFrame,
    readings: DataFrame,
    clock_skews: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build the curated table, shifting events to the device clock before joining to readings.

    Only confirmed skews are applied. ``event_ts`` keeps the phone timestamp, and ``lag_seconds``
    records the shift.
    """
    confirmed_skews = select_by_user_email(
        clock_skews.filter("is_confirmed"), "serial_number", "lag_seconds"
    )
    owners = lookup_join(
        get_owner_records(customers), confirmed_skews, on=USER_DEVICE_KEYS, how="left"
    )
    owners = materialize(owners.fillna(0, ["lag_seconds"]), "owners")
    owner_events = join_validated_events_to_owners(events, customers, owners, settings)
    on_device_clock = owner_events.withColumn(
        "event_epoch", expr("event_epoch + lag_seconds")
    )
    matched = match_exactly(on_device_clock, readings, settings)
    on_phone_clock = matched.withColumn(
        "event_epoch", expr("event_epoch - lag_seconds")
    )
    return to_curated_schema(expand_duplicates(on_phone_clock), "lag_seconds")
