from collections import Counter

import pytest
from pyspark import TaskContext

from stridesieve import Settings
from stridesieve.operators import checks, validation
from stridesieve.quality.events import count_verdicts_by_user
from stridesieve.queries.inputs import read_phone_tables, read_sensor_tables
from tests.compare import assert_results_equal, collect_metrics, collect_sorted_rows
from tests.frames import NAN, configured, customers, events, readings, record


def collect_event_epochs(result):
    return sorted(row.event_epoch for row in result.rows.collect())


def test_null_check_keeps_nan_and_counts_each_row_once(spark):
    result = checks.check_nulls(
        events(
            spark,
            ("ann", 1, 0.0, NAN, 1.0),
            ("ann", 2, None, None, 1.0),
            ("ann", 3, 0.0, None, 1.0),
            ("ann", 4, 0.0, 0.0, None),
        )
    )
    assert (collect_event_epochs(result), collect_metrics(result.report)) == (
        [1],
        {"null_axis_rows": 3},
    )


def test_range_check_bounds_are_inclusive(spark):
    result = checks.check_range(
        events(
            spark,
            ("ann", 1, -5.0, 5.0, 0.0),
            ("ann", 2, 5.001, 0.0, 0.0),
            ("ann", 3, 0.0, NAN, 0.0),
            ("ann", 4, 0.0, 0.0, float("-inf")),
            ("ann", 5, None, 0.0, 8.0),
            ("ann", 6, None, 0.0, 0.0),
        )
    )
    assert (collect_event_epochs(result), collect_metrics(result.report)) == (
        [1],
        {"out_of_range_rows": 4},
    )


def test_duplicate_check_keeps_one_intact_row_per_key_regardless_of_input_order(spark):
    expected_rows = [(None, None, NAN, 2.0, 2.0, 7), ("ann", 1, 1.0, 3.0, 9.0, 8)]
    duplicate_rows = [
        (None, None, None, 1.0, 1.0, 1),
        ("ann", 1, 1.0, 4.0, 0.0, 2),
        ("ann", 1, 1.0, None, 0.0, 3),
        ("ann", 1, NAN, 0.0, 0.0, 4),
    ]
    for rows in (expected_rows + duplicate_rows, duplicate_rows + expected_rows):
        result = checks.check_duplicates(events(spark, *rows))
        assert_results_equal(result.rows, events(spark, *expected_rows))
        assert collect_metrics(result.report) == {"duplicate_rows": 4}


def test_consent_check_keeps_events_at_or_after_consent_time(spark):
    event_rows = [("ann", 49), ("ann", 50), ("ann", 51), ("ann", None)]
    event_rows += [("Ann", 60), ("bo", 60), (None, 60)]
    customers_df = customers(
        spark, record("ann", 50), record("bo", None), record(None, 0)
    )
    result = checks.check_consent(events(spark, *event_rows), customers_df)
    assert collect_event_epochs(result) == [50, 51]
    assert collect_metrics(result.report) == {
        "no_consent_rows": 3,
        "pre_consent_rows": 1,
    }


def test_consent_check_uses_configured_purpose(spark):
    customers_df = customers(spark, record("ann", 0, share_with_public_as_of_date=20))
    events_df = events(spark, ("ann", 10), ("ann", 20))
    assert collect_event_epochs(
        checks.check_consent(
            events_df, customers_df, Settings(consent_purpose="public")
        )
    ) == [20]
    assert (
        collect_event_epochs(
            checks.check_consent(
                events_df, customers_df, Settings(consent_purpose="friends")
            )
        )
        == []
    )


SINGLE_CHECKS = {
    "nulls": lambda events_df, customers_df, readings_df: checks.check_nulls(events_df),
    "range": lambda events_df, customers_df, readings_df: checks.check_range(events_df),
    "duplicates": lambda events_df, customers_df, readings_df: checks.check_duplicates(
        events_df
    ),
    "consent": lambda events_df, customers_df, readings_df: checks.check_consent(
        events_df, customers_df
    ),
    "readings": lambda events_df, customers_df, readings_df: validation.validate_readings(
        readings_df
    ),
}


@pytest.mark.parametrize("name", SINGLE_CHECKS)
def test_stored_check_matches_lazy_rows_and_report(spark, data_dir, tmp_path, name):
    lazy_result = SINGLE_CHECKS[name](*read_sensor_tables(spark, data_dir))
    stored_result = lazy_result.stored(str(tmp_path))
    assert_results_equal(stored_result.rows, lazy_result.rows)
    assert collect_metrics(stored_result.report) == collect_metrics(lazy_result.report)


def test_stored_check_reads_each_event_once(spark, tmp_path):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    events_df = events(
        spark, *(("ann", epoch % 5, 0.0, 0.0, 1.0) for epoch in range(8))
    )
    stored_result = checks.check_duplicates(
        events_df.mapInArrow(count_rows, events_df.schema)
    ).stored(str(tmp_path))
    assert (
        collect_event_epochs(stored_result),
        collect_metrics(stored_result.report),
    ) == ([0, 1, 2, 3, 4], {"duplicate_rows": 3})
    assert rows_read.value == 8


def test_each_event_is_counted_under_its_first_failed_check(spark, tmp_path):
    events_df = events(
        spark,
        ("ann", 10, None, 0.0, 9.0),
        ("ann", 10, -9.0, 0.0, 0.0),
        ("ann", 10, 2.0, 0.0, 0.0),
        ("ann", 10, 1.0, 0.0, 0.0),
        ("ann", 1, 0.0, 0.0, 0.0),
        ("ann", None, 0.0, 0.0, 0.0),
        ("nobody", 10, 0.0, 0.0, 0.0),
    )
    result = validation.write_validated(
        events_df, customers(spark, record("ann", 5)), str(tmp_path)
    )
    assert collect_sorted_rows(result.rows.select("event_epoch", "x")) == [(10, 1.0)]
    assert collect_metrics(result.report) == {
        "total_rows": 7,
        "null_axis_rows": 1,
        "out_of_range_rows": 1,
        "duplicate_rows": 1,
        "no_consent_rows": 1,
        "pre_consent_rows": 1,
        "unclassified_rows": 1,
        "dropped_rows": 6,
    }


def test_duplicate_customers_fan_out_validated_events_but_not_valid_events(spark):
    events_df = events(spark, ("ann", 10, 0.0, 0.0, 1.0))
    customers_df = customers(
        spark, *(record("ann", consent) for consent in (0, 0, 5, 20, None))
    )
    assert validation.build_validated_events(events_df, customers_df).count() == 3
    assert validation.valid_events(events_df, customers_df).count() == 1
    assert (
        collect_metrics(validation.summarize_validation(events_df, customers_df))[
            "dropped_rows"
        ]
        == -2
    )


@pytest.mark.parametrize(
    "settings",
    [
        Settings(),
        Settings(enforce_consent=False, axis_min=-0.5),
        Settings(duplicate_keys=("event_ts",)),
        Settings(duplicate_keys=("user", "event_ts", "x", "y", "z")),
    ],
    ids=["defaults", "consent_off", "keys_without_user", "exact_copies_only"],
)
def test_validated_table_summary_and_verdicts_are_consistent(
    spark, awkward_dir, tmp_path, settings
):
    tables = read_phone_tables(spark, awkward_dir)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        stored_result = validation.write_validated(*tables, str(tmp_path), settings)
    assert_results_equal(
        stored_result.rows, validation.build_validated_events(*tables, settings)
    )
    assert_results_equal(
        stored_result.report, validation.summarize_validation(*tables, settings)
    )

    classified_rows = validation.classify_events(*tables, settings).collect()
    assert Counter(
        (row.user_email, f"{row.verdict}_rows") for row in classified_rows
    ) == {
        (row.user_email, name): count
        for row in count_verdicts_by_user(*tables, settings)
        .drop("total_rows")
        .collect()
        for name, count in row.asDict().items()
        if name != "user_email" and count
    }


def test_dropped_row_counts_stay_exact_when_write_tasks_are_retried(
    spark, small_dir, tmp_path, monkeypatch
):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            (tmp_path / "failed").touch()
            raise RuntimeError("lost on purpose")

    def inject_task_failure(df):
        return df.mapInArrow(fail_first_attempt, df.schema)

    monkeypatch.setattr(validation, "normalize_events", inject_task_failure)
    tables = read_phone_tables(spark, small_dir)
    stored_result = validation.write_validated(*tables, str(tmp_path / "validated"))
    assert (tmp_path / "failed").exists()
    assert_results_equal(stored_result.report, validation.summarize_validation(*tables))


def test_empty_input_produces_all_zero_summary(spark, empty_dir, tmp_path):
    for tables in (
        read_phone_tables(spark, empty_dir),
        (events(spark), customers(spark)),
    ):
        summary = collect_metrics(
            validation.write_validated(*tables, str(tmp_path)).report
        )
        assert len(summary) == 8 and set(summary.values()) == {0}


def test_dropped_rows_are_counted_when_all_events_are_rejected(spark, tmp_path):
    events_df = events(spark, ("ann", 1, 0.0, 0.0, 1.0), ("ann", 2, None, 0.0, 1.0))
    summary = collect_metrics(
        validation.write_validated(events_df, customers(spark), str(tmp_path)).report
    )
    assert (summary["no_consent_rows"], summary["dropped_rows"]) == (1, 2)


def test_validate_readings_drops_null_out_of_range_and_duplicate_rows(spark):
    result = validation.validate_readings(
        readings(
            spark,
            ("2025-01-01T11:00:00", "S1", 200),
            ("2025-01-01T00:00:00Z", "S1", 20),
            ("2025-01-01T11:00:00", "S1", 19),
            ("2025-01-01T11:00:00", "S1", None),
            ("2025-01-01T11:00:00", None, 50),
            ("soon", "S1", 999),
        )
    )
    assert [row.distance_from_object for row in result.rows.collect()] == [20]
    assert collect_metrics(result.report) == {
        "total_rows": 6,
        "null_rows": 3,
        "out_of_range_rows": 1,
        "duplicate_rows": 1,
        "dropped_rows": 5,
    }
