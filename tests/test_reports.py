"""Check that quality reports detect injected anomalies and ignore cases just below threshold."""

import random
from datetime import date

from stridesieve.operators.alignment import curate
from stridesieve.quality import audits, clocks
from stridesieve.quality.events import compute_daily_alerts, find_stuck_sensor_runs
from tests.compare import collect_sorted_rows
from tests.frames import (
    BASE_EPOCH,
    format_device_time,
    customers,
    events,
    make_df,
    to_micros,
    readings,
    record,
)

SECONDS_PER_DAY = 86_400


def make_events_and_distances(spark, offsets_seconds):
    """Return phone events and the distances a healthy device would measure, keyed by epoch."""
    rng = random.Random(1)
    distances = {
        BASE_EPOCH + offset: rng.randint(50, 150) for offset in offsets_seconds
    }
    events_df = events(
        spark, *(("ann", epoch, 0.0, 0.0, d / 100) for epoch, d in distances.items())
    )
    return events_df, distances


def count_correct_matches(curated_df):
    return curated_df.filter("round(z * 100) = distance_from_object").count()


def test_device_timezone_offset_is_detected_and_corrected(spark):
    events_df, distances = make_events_and_distances(spark, range(40))
    readings_df = readings(
        spark,
        *((format_device_time(epoch, 570), "S1", d) for epoch, d in distances.items()),
    )
    customers_df = customers(spark, record("ann"))
    offsets_df = clocks.zone_offsets(events_df, customers_df, readings_df)
    assert collect_sorted_rows(offsets_df) == [("S1", 570, 40, 0)]
    assert (
        count_correct_matches(
            curate(
                events_df,
                customers_df,
                clocks.apply_zone_offsets(readings_df, offsets_df),
            )
        )
        == 40
    )


def test_one_hour_offset_in_hourly_readings_is_corrected_despite_spurious_matches(
    spark,
):
    events_df, distances = make_events_and_distances(spark, range(0, 12 * 3600, 3600))
    readings_df = readings(
        spark,
        *((format_device_time(epoch, 600), "S1", d) for epoch, d in distances.items()),
    )
    corrected_df = clocks.curate_with_zone_correction(
        events_df, customers(spark, record("ann")), readings_df
    )
    assert collect_sorted_rows(corrected_df.select("offset_minutes")) == [(600,)] * 12
    assert count_correct_matches(corrected_df) == 12


def test_positive_clock_skew_is_detected_and_corrected(spark):
    events_df, distances = make_events_and_distances(spark, range(60))
    readings_df = readings(
        spark, *((epoch + 3, "S1", d) for epoch, d in distances.items())
    )
    tables = events_df, customers(spark, record("ann")), readings_df
    skews_df = clocks.estimate_clock_skews(clocks.compute_lag_correlations(*tables))
    assert collect_sorted_rows(
        skews_df.select("lag_seconds", "pair_count", "is_confirmed")
    ) == [(3, 60, True)]
    assert (
        count_correct_matches(clocks.curate_with_clock_correction(*tables, skews_df))
        == 60
    )


def test_lag_correlation_alone_does_not_confirm_clock_skew(spark):
    events_df, distances = make_events_and_distances(spark, range(60))
    readings_df = readings(
        spark, *((epoch, "S1", distances.get(epoch - 1, 99)) for epoch in distances)
    )
    skews_df = clocks.estimate_clock_skews(
        clocks.compute_lag_correlations(
            events_df, customers(spark, record("ann")), readings_df
        )
    )
    assert collect_sorted_rows(skews_df.select("lag_seconds", "is_confirmed")) == [
        (1, False)
    ]


def test_alert_fires_only_when_invalid_rate_exceeds_three_times_baseline(spark):
    def make_day_rows(day_offset, num_invalid):
        return [
            (
                "ann",
                1,
                9.0 * (n < num_invalid),
                0.0,
                0.0,
                BASE_EPOCH + day_offset * SECONDS_PER_DAY,
            )
            for n in range(10)
        ]

    events_df = events(
        spark,
        *make_day_rows(0, 1),
        *make_day_rows(28, 3),
        *make_day_rows(57, 1),
        *make_day_rows(58, 4),
    )
    alerts_df = (
        compute_daily_alerts(events_df)
        .orderBy("arrival_day")
        .select("usual_share", "alert")
    )
    assert alerts_df.collect() == [
        (None, False),
        (0.1, False),
        (None, False),
        (0.1, True),
    ]


def test_stuck_sensor_run_spans_time_gaps_and_ends_on_value_change(spark):
    x_by_offset = {
        0: 1,
        1: 2,
        3599: 2,
        3600: 2,
        9 * SECONDS_PER_DAY: 2,
        9 * SECONDS_PER_DAY + 1: 2,
        9 * SECONDS_PER_DAY + 2: 1,
    }
    x_by_offset |= {9 * SECONDS_PER_DAY + 3 + n: 2 for n in range(4)}
    valid_df = events(
        spark,
        *(("ann", BASE_EPOCH + t, float(x), 0.0, 0.0) for t, x in x_by_offset.items()),
    )
    expected = (
        "ann",
        to_micros(BASE_EPOCH + 1),
        to_micros(BASE_EPOCH + 9 * SECONDS_PER_DAY + 1),
        5,
        2.0,
        0.0,
        0.0,
    )
    assert collect_sorted_rows(find_stuck_sensor_runs(valid_df)) == [expected]


def test_monthly_diff_counts_duplicate_rows(spark):
    def make_version(*x_values):
        df = make_df(spark, "x bigint", [(x,) for x in x_values])
        return df.selectExpr("x", f"timestamp_seconds({BASE_EPOCH}) AS event_ts")

    diff_df = audits.diff_by_month(
        make_version(1, 1, 1, None, 2), make_version(1, None, 3)
    )
    assert collect_sorted_rows(diff_df) == [(date(2025, 3, 1), 2, 3, 1)]
