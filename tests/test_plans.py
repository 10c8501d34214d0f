"""Regression tests for the physical plan properties that the core jobs need to scale."""

import re

import pytest

from stridesieve import Settings
from stridesieve.operators.alignment import curate
from stridesieve.operators.validation import build_validated_events
from stridesieve.quality.audits import diff_by_month
from stridesieve.queries import analytics, curation, devices, monitoring, validation
from stridesieve.queries.inputs import read_phone_tables, read_sensor_tables
from tests.frames import (
    BASE_EPOCH,
    configured,
    customers,
    make_df,
    get_physical_plan,
    readings,
    record,
)


@pytest.fixture(autouse=True)
def unabridged_plans(spark):
    with configured(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield


def find_table_scans(plan, table):
    return [line for line in plan.splitlines() if f"/{table}.parquet" in line]


def test_curation_scans_each_sensor_table_once_with_predicate_pushdown(
    spark, medium_dir
):
    plan = get_physical_plan(curate(*read_sensor_tables(spark, medium_dir)))
    (event_scan,), (reading_scan,) = find_table_scans(
        plan, "accelerometer"
    ), find_table_scans(plan, "step_trainer")
    assert (
        "GreaterThanOrEqual(x,-5.0)" in event_scan
        and "LessThanOrEqual(z,5.0)" in event_scan
    )
    assert "IsNotNull(serial_number)" in reading_scan
    assert "received_epoch" not in plan and "phone#" not in plan


def test_headline_metrics_read_and_deduplicate_events_once(spark, medium_dir):
    event_scans = find_table_scans(
        get_physical_plan(curation.headline_metrics(spark, medium_dir)), "accelerometer"
    )
    assert sorted("ReadSchema: struct<>" in scan for scan in event_scans) == [
        False,
        True,
    ]


def test_audit_computes_verdicts_once_for_sample_and_totals(spark, medium_dir):
    sample_df = validation.validation_audit_sample(spark, medium_dir)
    sample_df.collect()
    final_plan = get_physical_plan(sample_df).partition("== Initial Plan ==")[0]
    # Expect two event scans: one for rows that fail axis validation and one for the rest.
    assert (
        len(find_table_scans(final_plan, "accelerometer")) == 2
        and len(find_table_scans(final_plan, "customers")) == 1
    )


def test_validation_shuffles_events_once_even_without_broadcast(
    spark, no_broadcast, small_dir
):
    events_df = spark.range(50_000).selectExpr(
        "string(if(id % 3 = 0, 0, id % 500)) AS user_email",
        "id AS event_epoch",
        *(f"sin(id) AS {axis}" for axis in "xyz"),
    )
    plan = get_physical_plan(
        build_validated_events(events_df, read_phone_tables(spark, small_dir)[1])
    )
    shuffle_keys = re.findall(
        r"Exchange hashpartitioning\((.*?), \d+\)", re.sub(r"#\d+L?", "", plan)
    )
    event_shuffle_keys = ["user_email, _piece"]
    customer_shuffle_keys = ["user_email, _piece", "user_email, consent_epoch"]
    assert shuffle_keys == event_shuffle_keys + customer_shuffle_keys


def test_curation_diff_shuffles_events_once_per_version(spark):
    epochs = range(BASE_EPOCH, BASE_EPOCH + 2000)
    events_df = make_df(
        spark, "accelerometer", [("ann", t, 2.0 * (t % 2), 0.0, 1.0) for t in epochs]
    )
    readings_df = readings(spark, *((t, "S1", 40) for t in epochs))
    tables = (
        events_df,
        customers(spark, record("ann", 1), record("ann", 2)),
        readings_df,
    )
    broadcast_customers_only = {"spark.sql.autoBroadcastJoinThreshold": "1k"}
    with configured(spark, broadcast_customers_only):
        diff_df = diff_by_month(
            curate(*tables), curate(*tables, Settings(axis_max=1.5))
        )
        plan = re.sub(r"#\d+L?", "", get_physical_plan(diff_df))
        assert [row[1:] for row in diff_df.collect()] == [(4000, 4000, 0)]
    shuffle_keys = re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", plan)
    # Each version shuffles its events and its readings.
    assert [keys for keys in shuffle_keys if "event_" in keys] == [
        "event_ts, serial_number"
    ] * 4


@pytest.mark.parametrize(
    "query",
    [
        curation.curated_window,
        analytics.rolling_motion,
        analytics.recording_sessions,
        analytics.distance_gap_fill,
        devices.device_clock_skew,
        devices.device_zone_offsets,
        monitoring.daily_quality_alerts,
        monitoring.stuck_sensor_runs,
    ],
)
def test_time_series_queries_avoid_single_partition_cross_joins_and_python_udfs(
    spark, small_dir, query
):
    plan = get_physical_plan(query(spark, small_dir))
    assert not re.search("SinglePartition|Cartesian|NestedLoop|Python|Pandas", plan)
