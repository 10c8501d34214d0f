"""Suggest owners for unregistered devices and group accounts that share devices."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, greatest, lit, row_number

from stridesieve.functions.times import to_exact_epoch
from stridesieve.operators.components import find_connected_components
from stridesieve.operators.projection import min_row_per_key, union_all
from stridesieve.operators.skew import lookup_join
from stridesieve.operators.validation import select_timestamped_readings
from stridesieve.settings import DEFAULTS, Settings
from stridesieve.sources.scratch import materialize

PLACEHOLDER_SERIAL = "000000000000"

DEVICE = ["serial_number"]
INSTANT = ["event_epoch"]
SHARDS_PER_TIER = 64
PROBE_INSTANTS = 8
FAVOURITES = 4


def group_linked_accounts(
    records: DataFrame, placeholder: str = PLACEHOLDER_SERIAL
) -> DataFrame:
    """Assign each email to its connected component of accounts linked by shared devices.

    Each group is identified by its minimum email. The placeholder serial number creates no links.
    """
    records = records.filter("email IS NOT NULL").select("email", "serial_number")
    user_devices = records.filter(col("serial_number") != placeholder)
    devices = user_devices.groupBy(*DEVICE).agg(F.min("email").alias("first_holder"))
    components = find_connected_components(
        lookup_join(user_devices, devices, on=DEVICE).select("email", "first_holder")
    )

    # Attribute each device to its minimum email so it is counted only once per group.
    attributed_devices = devices.withColumnRenamed("first_holder", "email")
    account_devices = union_all(records.select("email"), attributed_devices)
    accounts = account_devices.groupBy("email").agg(
        count("serial_number").alias("devices")
    )
    members = accounts.join(components.toDF("email", "root"), "email", "left")
    members = members.selectExpr(
        "email", "coalesce(root, email) AS group_email", "devices"
    )
    members = materialize(members, "group-members")
    group_sizes = members.groupBy("group_email").agg(
        count("*").alias("group_accounts"), F.sum("devices").alias("group_devices")
    )
    joined = lookup_join(members, group_sizes, on=["group_email"])
    return joined.select("email", "group_email", "group_accounts", "group_devices")


def suggest_owners(
    events: DataFrame,
    customers: DataFrame,
    readings: DataFrame,
    settings: Settings = DEFAULTS,
    min_overlap: int = 10,
) -> DataFrame:
    """Return the user who shares the most timestamps with each unregistered device.

    Joining every such device to every user on a hot timestamp would be quadratic, so candidates
    are pruned by prefix filtering. A device's few rarest timestamps (those with the fewest users)
    yield seed candidates, which are scored exactly. If the best seed misses ``m`` timestamps, any
    other candidate may miss at most ``m``, so only the rarest ``2 * m`` plus a small margin are
    searched. The result is exact, with ties broken by the minimum email.
    """
    known_devices = customers.select(*DEVICE, lit(True).alias("known")).distinct()
    orphan_readings = lookup_join(
        readings, known_devices, on=DEVICE, how="left"
    ).filter("known IS NULL")
    instants = (
        select_timestamped_readings(orphan_readings, settings)
        .select(*DEVICE, "sensor_ts")
        .distinct()
    )
    instants = instants.select(
        *DEVICE, to_exact_epoch("sensor_ts").alias("event_epoch")
    )
    instants = materialize(instants, "orphan-instants")

    presence = events.select("user_email", *INSTANT).dropna()
    presence = lookup_join(
        presence, instants.select(*INSTANT).distinct(), on=INSTANT
    ).distinct()
    presence = materialize(presence, "presence")
    user_counts = presence.groupBy(*INSTANT).agg(count("*").alias("crowd"))
    ranked = _rank_instants_by_user_count(
        lookup_join(instants, user_counts, on=INSTANT)
    )
    ranked = materialize(
        ranked.filter(col("attended") >= min_overlap), "ranked-instants"
    )

    probe_matches = _meetings(ranked.filter(col("quieter") < PROBE_INSTANTS), presence)
    candidate_rank = row_number().over(
        Window.partitionBy(*DEVICE).orderBy(desc("hits"), "user_email")
    )
    seed_candidates = probe_matches.withColumn("place", candidate_rank).filter(
        col("place") <= FAVOURITES
    )
    threshold = greatest(F.max("shared_instants"), lit(min_overlap)).alias("target")
    thresholds = (
        _shared_instants(seed_candidates, ranked, presence)
        .groupBy(*DEVICE)
        .agg(threshold)
    )
    candidates = _find_candidate_owners(
        ranked, materialize(thresholds, "targets"), presence
    )
    scores = _shared_instants(candidates, ranked, presence)

    sort_columns = [expr("-shared_instants AS rank"), "user_email", "shared_instants"]
    best_matches = min_row_per_key(
        scores.filter(col("shared_instants") >= min_overlap), DEVICE, sort_columns
    )
    totals = instants.groupBy(*DEVICE).agg(count("*").alias("device_instants"))
    return best_matches.drop("rank").join(totals, DEVICE)


def _rank_instants_by_user_count(matched_instants: DataFrame) -> DataFrame:
    """Rank each device's timestamps in tiers by user count.

    Adds ``attended``, the device's number of timestamps with at least one user, and ``quieter``,
    the number of those in lower tiers. Only the tiers (at most a few thousand per device) are
    sorted, which avoids sorting all of a device's timestamps in one task.
    """
    base_tier = f"floor(4 * log2(crowd)) * {SHARDS_PER_TIER}"
    tier = expr(f"{base_tier} + pmod(hash(event_epoch), {SHARDS_PER_TIER})")
    tiered = matched_instants.withColumn("tier", tier)
    device_window = Window.partitionBy(*DEVICE)
    tier_counts = (
        tiered.groupBy(*DEVICE, "tier")
        .count()
        .select(
            *DEVICE,
            "tier",
            F.sum("count").over(device_window).alias("attended"),
            (F.sum("count").over(device_window.orderBy("tier")) - col("count")).alias(
                "quieter"
            ),
        )
    )
    ranked = lookup_join(tiered, tier_counts, on=[*DEVICE, "tier"])
    return ranked.select(*DEVICE, *INSTANT, "attended", "quieter")


def _meetings(instants: DataFrame, presence: DataFrame) -> DataFrame:
    """Count matching timestamps per device and user as ``hits``. This is the only all-pairs join."""
    matches = lookup_join(presence, instants.select(*DEVICE, *INSTANT), on=INSTANT)
    return matches.groupBy(*DEVICE, "user_email").agg(count("*").alias("hits"))


def _find_candidate_owners(
    ranked: DataFrame, thresholds: DataFrame, presence: DataFrame
) -> DataFrame:
    """Find users who can still reach a device's ``target`` after checking its rarest timestamps."""
    prefix = (
        lookup_join(ranked, thresholds, on=DEVICE)
        .withColumn("misses", expr("attended - target"))
        .filter(f"quieter < 2 * misses + {PROBE_INSTANTS}")
    )
    required_hits = prefix.groupBy(*DEVICE).agg(
        expr("count(*) - max(misses) AS needed")
    )
    return lookup_join(
        _meetings(prefix, presence), required_hits, on=DEVICE, census=ranked
    ).filter("hits >= needed")


def _shared_instants(
    candidates: DataFrame, ranked: DataFrame, presence: DataFrame
) -> DataFrame:
    """Compute the exact ``shared_instants`` count for each candidate device-user pair."""
    candidates = materialize(candidates.select(*DEVICE, "user_email"), "candidates")
    candidate_instants = lookup_join(
        ranked.select(*DEVICE, *INSTANT), candidates, on=DEVICE
    )
    matches = candidate_instants.join(presence, [*INSTANT, "user_email"])
    return matches.groupBy(*DEVICE, "user_email").agg(
        count("*").alias("shared_instants")
    )
