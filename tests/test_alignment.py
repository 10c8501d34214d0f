from stridesieve import Settings
from stridesieve.operators.alignment import curate, curate_with_counts
from tests.compare import collect_sorted_rows
from tests.frames import BASE_EPOCH, customers, events, to_micros, readings, record

WINDOW = Settings(alignment="window")


def matches(
    spark, event_offsets, reading_rows, settings=Settings(), people=(record("ann"),)
):
    """Return (seconds since BASE_EPOCH, distance) for each curated row."""
    events_df = events(
        spark,
        *(("ann", BASE_EPOCH + offset, 0.0, 0.0, 1.0) for offset in event_offsets),
    )
    readings_df = readings(
        spark, *((BASE_EPOCH + offset, *rest) for offset, *rest in reading_rows)
    )
    curated_df = curate(events_df, customers(spark, *people), readings_df, settings)
    pairs = collect_sorted_rows(curated_df.select("event_ts", "distance_from_object"))
    return [
        ((event_ts - to_micros(BASE_EPOCH)) // to_micros(1), distance)
        for event_ts, distance in pairs
    ]


def test_matches_only_owned_device_at_same_timestamp(spark):
    reading_rows = [
        (0, "S1", 30),
        (0, "S1", None),
        (0, "s1", 31),
        (1.5, "S1", 32),
        (2, None, 33),
    ]
    assert matches(spark, [0, 1, 2], reading_rows) == [(0, None), (0, 30)]


def test_wrong_time_zone_matches_different_readings(spark):
    reading_rows = [(-3600, "S1", 10), (0, "S1", 11)]
    assert matches(spark, [0], reading_rows) == [(0, 11)]
    assert matches(spark, [0], reading_rows, Settings(device_zone="+10:00")) == [
        (0, 10)
    ]


def test_two_identical_consenting_records_fan_out_to_four_rows(spark):
    assert (
        matches(spark, [0], [(0, "S1", 30)], people=[record("ann")] * 2)
        == [(0, 30)] * 4
    )


def test_heavily_duplicated_records_fan_out_only_matching_events(spark):
    duplicates = [record("ann")] * 50_000 + [record("bo", serial="S2")] * 300
    events_df = events(
        spark, *((user, BASE_EPOCH, 0.0, 0.0, 1.0) for user in ("ann", "bo"))
    )
    input_dfs = events_df, customers(spark, *duplicates)
    assert curate(*input_dfs, readings(spark, (BASE_EPOCH, "S2", 30))).count() == 300**2
    counts_df = curate_with_counts(*input_dfs, readings(spark, (BASE_EPOCH, "S1", 30)))
    assert collect_sorted_rows(counts_df.select("email", "repeats")) == [
        ("ann", 50_000**2)
    ]


def test_consenting_customer_matches_device_from_their_non_consenting_record(spark):
    customer_rows = [record("ann"), record("ann", None, "S2")]
    assert matches(spark, [0], [(0, "S2", 30)], people=customer_rows) == [(0, 30)]


def test_window_mode_picks_nearest_reading_and_breaks_ties_by_time_then_distance(spark):
    reading_rows = [(-2, "S1", 40), (2, "S1", 30), (97, "S1", 50), (100.5, "S1", 51)]
    reading_rows += [
        (200, "S1", None),
        (200, "S1", 61),
        (200, "S1", 60),
        (199, "S1", 20),
    ]
    assert matches(spark, [0, 100, 200], reading_rows, WINDOW) == [
        (0, 40),
        (100, 51),
        (200, 60),
    ]


def test_window_mode_tolerance_is_inclusive_and_spans_midnight(spark):
    reading_rows = [(4, "S1", 30), (105.5, "S1", 31), (3596, "S1", 32)]
    assert matches(spark, [-2, -1, 100, 3601, 3602], reading_rows, WINDOW) == [
        (-1, 30),
        (3601, 32),
    ]
