"""Customer record deduplication, version history and point-in-time lookups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    isnotnull,
    lag,
    lead,
    lit,
    row_number,
    struct,
    timestamp_seconds,
)

from stridesieve.functions.rules import is_consented
from stridesieve.functions.times import MIN_EPOCH, is_valid_epoch, instant
from stridesieve.operators.alignment import match_exactly
from stridesieve.operators.consent import USER_KEY
from stridesieve.operators.projection import (
    count_duplicates,
    min_row_per_key,
    union_all,
)
from stridesieve.operators.skew import detect_hot_keys, lookup_join
from stridesieve.operators.timeline import aggregate_as_of, block_start
from stridesieve.operators.validation import filter_valid_axes
from stridesieve.schemas import AXES, CUSTOMERS, DISTANCE
from stridesieve.settings import DEFAULTS, Settings
from stridesieve.sources.tables import store


def union_customer_records(customers: DataFrame, updates: DataFrame) -> DataFrame:
    """Union exported records (null ``update_id``) with updates, dropping rows with a null email."""
    return union_all(customers, updates).filter("email IS NOT NULL")


def precedence_order(keys: Sequence[str] = ("email",)) -> list[Column | str]:
    """Return sort columns that put a key's latest record first and include all its non-key fields.

    Records sort by ``last_update_date`` descending, nulls last; then by ``update_id`` descending,
    updates before exported records; then by the remaining columns ascending. Bitwise NOT (``~``)
    reverses an integer's sort order.
    """
    latest_first = expr(
        "named_struct('undated', last_update_date IS NULL, 'age', ~last_update_date, "
        "'exported', update_id IS NULL, 'edit_age', ~update_id) AS _precedence"
    )
    return [
        latest_first,
        *(name for name in CUSTOMERS.columns if name not in keys),
        "update_id",
    ]


def get_latest_records(
    records: DataFrame, *aggregates: Column, keys: Sequence[str] = ("email",)
) -> DataFrame:
    """Return the full latest record for each key, with any aggregates over all its records."""
    return min_row_per_key(records, keys, precedence_order(keys), *aggregates).drop(
        "_precedence"
    )


def compact_updates(edits: DataFrame, until: int | None) -> DataFrame:
    """Compact the updates received at or before ``until`` into the latest record per email.

    Compacted records have a null ``received_epoch`` and are treated as always known. The result of
    :func:`release_as_of_arrival_time` is unchanged for events arriving at or after ``until``.
    """
    received_epoch = col("received_epoch")
    is_compactable = received_epoch.isNull() | (
        received_epoch <= lit(until).cast("long")
    ).eqNullSafe(True)
    with_email = edits.filter("email IS NOT NULL")
    return union_all(
        with_email.filter(~is_compactable),
        get_latest_records(with_email.filter(is_compactable)),
    )


def build_version_history(
    records: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build an SCD Type 2 history of each customer's device and consent.

    ``valid_from`` is inclusive; ``valid_to`` is exclusive, and null for the current version. Changes
    are detected within time blocks and numbered using one summary row per block, so a frequently
    updated account never has its full history sorted in one task.
    """
    deduplicated = get_latest_records(
        records.filter(is_valid_epoch("last_update_date")),
        keys=("last_update_date", "email"),
    )
    block_window = Window.partitionBy("email", "block").orderBy("epoch")
    consent_ts = instant(settings.consent_column).alias("consent_ts")
    states = deduplicated.select(
        "email",
        col("last_update_date").alias("epoch"),
        block_start("last_update_date").alias("block"),
        struct("serial_number", consent_ts).alias("state"),
    ).withColumn("differs", col("state") != lag("state").over(block_window))

    changes = states.join(_compute_block_boundaries(states), ["email", "block"])
    changes = changes.filter(coalesce("differs", "first_differs"))
    next_change_epoch = coalesce(lead("epoch").over(block_window), "next_change")
    return changes.select(
        "email",
        (col("versions_before") + row_number().over(block_window))
        .cast("int")
        .alias("version_no"),
        "state.*",
        timestamp_seconds("epoch").alias("valid_from"),
        timestamp_seconds(next_change_epoch).alias("valid_to"),
    )


def _compute_block_boundaries(states: DataFrame) -> DataFrame:
    """For each block, compute whether its first record is a change, the number of versions in
    earlier blocks, and the time of the first change in a later block."""
    summaries = states.groupBy("email", "block").agg(
        expr("min(struct(epoch, state)) AS head"),
        expr("max_by(state, epoch) AS last_state"),
        expr("count_if(differs) AS inner_changes"),
        expr("min(epoch) FILTER (WHERE differs) AS first_inner_change"),
    )
    asc_window = Window.partitionBy("email").orderBy("block")
    desc_window = Window.partitionBy("email").orderBy(desc("block"))
    preceding_window, following_window = (
        w.rowsBetween(Window.unboundedPreceding, -1) for w in (asc_window, desc_window)
    )
    first_differs = ~col("head.state").eqNullSafe(lag("last_state").over(asc_window))
    change_count = expr("inner_changes + int(first_differs)")
    first_change_epoch = expr("if(first_differs, head.epoch, first_inner_change)")
    return summaries.withColumn("first_differs", first_differs).select(
        "email",
        "block",
        "first_differs",
        coalesce(F.sum(change_count).over(preceding_window), lit(0)).alias(
            "versions_before"
        ),
        F.min(first_change_epoch).over(following_window).alias("next_change"),
    )


def curate_as_of_event_time(
    events: DataFrame,
    history: DataFrame,
    readings: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Curate events using the device and consent of the customer version valid at event time.

    Events that predate a customer's first version use that version.
    """
    versions = history.selectExpr(
        "email AS user_email",
        f"if(version_no = 1, {MIN_EPOCH}, unix_seconds(valid_from)) AS event_epoch",
        "struct(version_no, serial_number, unix_seconds(consent_ts) AS consent_epoch) AS version",
    )
    valid_events = events.filter(
        isnotnull("user_email") & is_valid_epoch("event_epoch")
    )
    deduplicated = filter_valid_axes(valid_events, settings).merged()
    enriched = aggregate_as_of(
        deduplicated, versions, "user_email", "event_epoch", F.max
    )
    enriched = enriched.select("user_email", "event_epoch", *AXES, "version.*")
    if settings.enforce_consent:
        enriched = enriched.filter(is_consented())
    return match_exactly(enriched, readings, settings).selectExpr(
        "user_email AS email",
        "version_no",
        "serial_number",
        "timestamp_seconds(event_epoch) AS event_ts",
        *AXES,
        DISTANCE,
    )


def release_as_of_arrival_time(
    events: DataFrame,
    records: DataFrame,
    settings: Settings = DEFAULTS,
    active_users_path: str | None = None,
) -> DataFrame:
    """Filter events by consent and add their device, using the latest record known at arrival time.

    Records with a null arrival time are treated as always known. The latest record is resolved only
    for users who have events, and once per user and arrival second rather than once per event.

    Args:
        active_users_path: Directory in which to materialize the users who have events. Set this if
            the events are cached, as Spark then recomputes derived DataFrames on every use.
    """
    join_keys = ["user_email", "received_epoch"]
    received_records = records.select(
        col("email").alias("user_email"),
        coalesce("received_epoch", lit(MIN_EPOCH)).alias("received_epoch"),
        struct(*precedence_order()).alias("record"),
    )
    arrivals = events.select(*join_keys).dropna().distinct()
    active_users = count_duplicates(events.select(*USER_KEY))
    hot_keys = []
    if active_users_path:
        active_users = store(active_users, active_users_path)
        hot_keys = detect_hot_keys(
            events, join_keys, row_count=active_users.agg(F.sum("repeats")).first()[0]
        )
    received_records = lookup_join(
        received_records, active_users.select(*USER_KEY), on=USER_KEY
    )
    latest_records = aggregate_as_of(
        arrivals, received_records, *join_keys, F.min
    ).selectExpr(
        *join_keys,
        "record.serial_number",
        f"record.{settings.consent_column} AS consent_epoch",
    )
    return (
        lookup_join(events, latest_records, on=join_keys, known_hot=hot_keys)
        .filter(is_consented())
        .selectExpr(
            "user_email",
            "timestamp_seconds(event_epoch) AS event_ts",
            *AXES,
            "received_epoch",
            "serial_number",
        )
    )
