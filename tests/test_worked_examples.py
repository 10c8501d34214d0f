"""Test queries on small inputs against manually calculated results."""

import json
from datetime import date

import pytest

from stridesieve.queries import get_all_queries
from stridesieve.schemas import TABLE_SCHEMAS
from tests.awkward_data import write_tables
from tests.compare import collect_sorted_rows
from tests.frames import NAN, BASE_EPOCH, format_device_time, to_micros, record

MARCH = date(2025, 3, 1)
FEBRUARY = date(2025, 2, 1)


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query_name, **tables):
        input_dir = write_tables(tmp_path, dict.fromkeys(TABLE_SCHEMAS, []) | tables)
        return collect_sorted_rows(get_all_queries()[query_name](spark, input_dir))

    return run_query


def at(second):
    return to_micros(BASE_EPOCH + second)


def move(second, user="ann", x=0.0, z=1.0):
    return user, None if second is None else BASE_EPOCH + second, x, 0.0, z, BASE_EPOCH


def make_reading(second, distance=50, serial="S1"):
    return format_device_time(BASE_EPOCH + second), serial, distance, BASE_EPOCH


def version(second, update_id=None, consent=BASE_EPOCH, serial="S1", **overrides):
    update_metadata = {
        "last_update_date": BASE_EPOCH + second,
        "update_id": update_id,
        "received_epoch": BASE_EPOCH,
    }
    return record("ann", consent, serial, **update_metadata | overrides)


def make_events_and_readings(distances):
    """Build input tables for one customer whose events and readings share timestamps."""
    return {
        "customers": [record("ann")],
        "accelerometer": list(map(move, distances)),
        "step_trainer": [
            make_reading(second, distance) for second, distance in distances.items()
        ],
    }


def test_history_adds_version_only_on_change_and_breaks_ties_by_latest_update(run):
    updates = [
        version(5, 1, phone="new"),
        version(9, 3, serial="S2"),
        version(9, 2, serial="S3"),
        version(9000, 4, consent=None, serial="S2"),
        version(9001, 5, consent=None, serial="S2"),
    ]
    snapshot_rows = [version(0), version(9, serial="S0")]
    assert run(
        "customer_history", customers=snapshot_rows, customer_updates=updates
    ) == [
        ("ann", 1, "S1", at(0), at(0), at(9)),
        ("ann", 2, "S2", at(0), at(9), at(9000)),
        ("ann", 3, "S2", None, at(9000), None),
    ]


def test_point_in_time_join_uses_effective_version_or_first_for_early_events(run):
    seconds = [-1, 0, 19, 20, 30]
    rows = run(
        "curated_point_in_time",
        customers=[version(10)],
        customer_updates=[version(20, 1, serial="S2"), version(30, 2, None, "S2")],
        accelerometer=list(map(move, seconds)),
        step_trainer=[
            make_reading(t, d, serial)
            for t in seconds
            for d, serial in ((1, "S1"), (2, "S2"))
        ],
    )
    assert [(*row[1:4], row[-1]) for row in rows] == [
        (1, "S1", at(0), 1),
        (1, "S1", at(19), 1),
        (2, "S2", at(20), 2),
    ]


def test_device_with_only_unparseable_timestamps_is_not_classified_as_silent(run):
    serial_by_user = {"ann": "S1", "bo": None, "cy": "S3", "di": "S4"}
    assert run(
        "unaligned_events",
        customers=[
            record(user, serial=serial) for user, serial in serial_by_user.items()
        ],
        accelerometer=[*(move(0, user) for user in serial_by_user), move(1)],
        step_trainer=[
            make_reading(0, None),
            make_reading(1.5),
            ("junk", "S4", 50, BASE_EPOCH),
        ],
    ) == [
        ("ann", at(1), "no_reading"),
        ("bo", at(0), "no_device"),
        ("cy", at(0), "silent_device"),
        ("di", at(0), "no_reading"),
    ]


def test_orphan_key_near_match_ignores_only_case_and_surrounding_spaces(run):
    assert run(
        "orphan_keys",
        customers=[record("änn ")],
        accelerometer=[
            move(0, user) for user in ["änn ", " ÄNN", " ÄNN", "änn\t", "", None]
        ],
        step_trainer=[make_reading(0, serial=serial) for serial in ["S1", "s1", None]],
    ) == [
        ("accelerometer", "", 1, False),
        ("accelerometer", " ÄNN", 2, True),
        ("accelerometer", "änn\t", 1, False),
        ("step_trainer", "s1", 1, True),
    ]


def test_baseline_median_averages_middle_two_values_for_even_count(run):
    reading_rows = [
        make_reading(0, 20),
        make_reading(0, 90),
        make_reading(1, 31),
        make_reading(2, 40),
        make_reading(3, 200),
        make_reading(4, 201),
    ]
    assert run("device_distance_baseline", step_trainer=reading_rows) == [
        ("S1", 4, 35.5, 10.0)
    ]


def test_step_detection_spans_midnight_and_allows_gaps_up_to_two_seconds(run):
    distances = {-2: 50, 0: 56, 1: 70, 2: 50, 5: 56, 6: 50, 7: 55, 8: 50, 9: 50}
    assert run("daily_step_counts", **make_events_and_readings(distances)) == [
        ("ann", "S1", date(2025, 2, 28), 1, 0),
        ("ann", "S1", MARCH, 8, 1),
    ]


def test_gap_fill_interpolates_from_neighbours_at_most_ten_seconds_away(run):
    distances = {-10: 40, -1: 0, 0: None, 1: None, 10: 60, 11: 999, 14: 100}
    reading_rows = [
        make_reading(second, distance)
        for second, distance in [*distances.items(), (14, None)]
    ]
    assert run("distance_gap_fill", step_trainer=reading_rows) == [
        ("S1", at(-1), None),
        ("S1", at(0), 50.0),
        ("S1", at(1), None),
        ("S1", at(11), 70.0),
    ]


def test_coverage_counts_distinct_timestamps_by_utc_month(run):
    assert run(
        "alignment_coverage",
        customers=[record("ann"), record("bo")],
        accelerometer=[move(0), move(0, "bo"), move(1)],
        step_trainer=[
            make_reading(-1),
            make_reading(0),
            make_reading(0, None),
            make_reading(0.5),
        ],
    ) == [("S1", FEBRUARY, 0, 1, 0, None), ("S1", MARCH, 2, 2, 1, 0.5)]


def test_key_conflicts_distinguish_exact_duplicates_from_differing_records(run):
    customer_rows = [
        record("ann"),
        record("ann"),
        record("bo"),
        record("bo", serial=None),
        record(None),
    ]
    assert run(
        "customer_key_conflicts", customers=[*customer_rows, record("Ann", serial="s1")]
    ) == [
        ("email", "ann", 2, 1, 1),
        ("email", "bo", 2, 2, 1),
        ("serial_number", "S1", 4, 3, 2),
    ]


def test_minute_features_use_population_stddev(run):
    tables = make_events_and_readings({0: 20, 59: 50, 60: 70, 61: 19})
    tables["accelerometer"][1] = move(59, x=3.0, z=4.0)
    assert run("motion_minute_features", **tables) == [
        ("ann", "S1", at(0), 2, 3.0, 2.0, 5.0, 35.0, 30),
        ("ann", "S1", at(60), 1, 1.0, 0.0, 1.0, 70.0, 0),
    ]


def test_age_bands_use_calendar_years_and_include_subtotals(run):
    assert run(
        "age_band_activity",
        customers=[
            *[record("ann", birth_day="1995-12-31 00:00:00")] * 2,
            record("bo", serial="S2", birth_day="1905-01-01"),
        ],
        accelerometer=[move(-1), move(0, z=3.0), move(0, "bo", z=5.0)],
        step_trainer=[
            make_reading(-1, 20),
            make_reading(0, 40),
            make_reading(0, 0, "S2"),
        ],
    ) == [
        ("30-39", "2025-02", 1, 1, 1.0, 20.0),
        ("30-39", "2025-03", 1, 1, 3.0, 40.0),
        ("30-39", "all", 2, 1, 2.0, 30.0),
        ("all", "all", 3, 2, 3.0, 30.0),
        ("unknown", "2025-03", 1, 1, 5.0, None),
        ("unknown", "all", 1, 1, 5.0, None),
    ]


def test_lineage_references_first_source_line_of_retained_event(run):
    customer = {"email": "ann", "serialNumber": "S1", "shareWithResearchAsOfDate": 0}
    event = {"user": "ann", "timestamp": BASE_EPOCH, "y": 0, "z": 1}
    feed_records = [
        *(("accelerometer", event | {"x": x}) for x in (2, 1, 1)),
        ("customers", customer),
        ("customers", customer),
        (
            "step_trainer",
            {"sensorReadingTime": format_device_time(BASE_EPOCH), "serialNumber": "S1"},
        ),
    ]
    lines = [
        (n, feed, feed, json.dumps(fields))
        for n, (feed, fields) in enumerate(feed_records)
    ]
    assert run("curated_lineage", landing_lines=lines) == [
        (1, 3, 5, "ann", "S1", at(0)),
        (1, 4, 5, "ann", "S1", at(0)),
    ]


def test_profile_distinct_count_normalizes_nans_and_signed_zeros(run):
    event_rows = [move(0, "", x) for x in (NAN, -NAN, 0.0, -0.0, None)]
    profile = {
        row[:2]: row[2:]
        for row in run("input_column_profile", accelerometer=event_rows)
    }
    assert len(profile) == 18
    assert profile["accelerometer", "x"] == (False, 5, 1, 2)
    assert profile["accelerometer", "user_email"] == (True, 5, 0, 1)
    assert profile["customers", "email"] == (True, 0, 0, 0)


def test_arrival_delay_on_boundary_falls_in_upper_band(run):
    event_rows = [
        move(second)
        for second in (None, 1, 0, -3599, -3600, -86_400, -604_799, -604_800)
    ]
    assert run(
        "arrival_delay_report",
        accelerometer=event_rows,
        step_trainer=[make_reading(0.5)],
    ) == [
        ("accelerometer", "longer", 1, 0.125),
        ("accelerometer", "negative", 1, 0.125),
        ("accelerometer", "under_day", 1, 0.125),
        ("accelerometer", "under_hour", 2, 0.25),
        ("accelerometer", "under_week", 2, 0.25),
        ("accelerometer", "unknown", 1, 0.125),
        ("step_trainer", "negative", 1, 1.0),
    ]


def test_range_limit_sweep_keeps_boundary_values_and_always_rejects_nan(run):
    event_rows = [
        move(0, x=-3.0),
        move(0, x=5.0),
        move(0, None, NAN),
        move(0, "bo", None, z=99.0),
    ]
    assert run("range_limit_sweep", accelerometer=event_rows) == [
        (2, 3, 0, 1),
        (3, 2, 1, 1),
        (4, 2, 1, 1),
        (5, 1, 2, 0),
        (8, 1, 2, 0),
        (16, 1, 2, 0),
    ]


def test_duplicates_conflict_only_when_in_range_and_numerically_different(run):
    same_key_rows = [
        move(0, x=1.0),
        move(0, x=1.0),
        move(0, x=1.5, z=-1.0),
        move(0, x=9.0),
    ]
    event_rows = [*same_key_rows, move(1, x=0.0), move(1, x=-0.0)]
    assert run("duplicate_conflicts", accelerometer=event_rows) == [
        ("ann", at(0), 3, 2, 2.0)
    ]


def test_heavy_sender_threshold_is_half_percent_of_rows_with_non_null_user(run):
    users = [*["ann"] * 5, *["bo"] * 3, *map(str, range(992)), *[None] * 500]
    assert run("heavy_senders", accelerometer=[move(0, u) for u in users]) == [
        ("ann", 5, 1000)
    ]


def test_standalone_checks_count_the_same_row_independently(run):
    event_rows = [
        *[move(-1, x=None, z=9.0)] * 2,
        move(0, x=NAN),
        move(None),
        *[move(None, None)] * 2,
    ]
    customer_rows = [record("ann", BASE_EPOCH), record("ann", None)]
    assert dict(
        run(
            "standalone_check_counts", accelerometer=event_rows, customers=customer_rows
        )
    ) == {
        "null_axis_rows": 2,
        "out_of_range_rows": 3,
        "duplicate_rows": 2,
        "no_consent_rows": 6,
        "pre_consent_rows": 2,
    }


def test_owner_device_map_joins_raw_event_to_every_matching_customer_record(run):
    customer_rows = [
        record("ann", None, customer_name="Ann"),
        record("ann", serial=None),
        record(None),
    ]
    event_rows = [move(0, x=9.0), move(0, "bo"), move(0, None)]
    assert run(
        "owner_device_map", accelerometer=event_rows, customers=customer_rows
    ) == [
        ("ann", BASE_EPOCH, 9.0, 0.0, 1.0, at(0), None, None, None),
        ("ann", BASE_EPOCH, 9.0, 0.0, 1.0, at(0), "Ann", None, "S1"),
    ]


def test_consent_audit_flags_rows_invalidated_by_updated_or_withdrawn_consent(run):
    tables = make_events_and_readings({0: 50, 1: 50, 2: 50})
    tables["customers"].append(record("bo"))
    tables["accelerometer"].append(move(2, "bo"))
    updates = [
        version(9, 1, consent=BASE_EPOCH + 2),
        version(9, 2, consent=None) | {"email": "bo"},
    ]
    assert run("curated_consent_audit", customer_updates=updates, **tables) == [
        ("ann", "pre_consent", 2, at(0), at(1)),
        ("bo", "no_consent", 1, at(2), at(2)),
    ]
