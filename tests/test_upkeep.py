"""Test that stored tables remain correct after late, replayed and interrupted updates."""

import re
from datetime import date
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest

from stridesieve import Settings
from stridesieve.operators.alignment import curate
from stridesieve.plans import backfill, incremental
from stridesieve.plans.customer_table import CustomerTable, count_missing_emails
from stridesieve.plans.incremental import (
    IncrementalCuratedTable,
    IncrementalValidatedTable,
)
from stridesieve.plans.reconcile import ConsentedEvents
from stridesieve.sources.stored_table import CommitLog, StoredTable
from stridesieve.sources.tables import store, write_partitions
from tests.compare import collect_metrics, collect_sorted_rows
from tests.frames import (
    BASE_EPOCH,
    customers,
    events,
    make_df,
    to_micros,
    get_parquet_mtimes,
    get_physical_plan,
    readings,
    record,
    stopping_at,
)

FEBRUARY = BASE_EPOCH - 1
MARCH = BASE_EPOCH
APRIL = BASE_EPOCH + 31 * 86_400


def make_events_df(spark, *epoch_x_pairs):
    return events(spark, *(("ann", epoch, x, 0.0, 1.0) for epoch, x in epoch_x_pairs))


def test_customer_merge_ignores_stale_and_duplicate_updates(spark, tmp_path):
    table = CustomerTable(spark, str(tmp_path))
    export_df = customers(
        spark, *(record(email, 1, last_update_date=10) for email in ("ann", "bo"))
    )
    updates = [
        record("ann", 2, last_update_date=9, update_id=9),
        record("bo", None, last_update_date=10, update_id=2),
        record("bo", 3, last_update_date=10, update_id=1),
        record("cy", 4, update_id=3),
        record(None, 5, update_id=4),
    ]
    updates = make_df(spark, "customer_updates", updates)
    for commit_name, batch_df in (
        ("edits", updates),
        ("export", export_df),
        ("resent", updates),
    ):
        table.merge(commit_name, batch_df)
    consents_df = table.read().select("email", "share_with_research_as_of_date")
    assert collect_sorted_rows(consents_df) == [("ann", 1), ("bo", None), ("cy", 4)]
    assert collect_metrics(count_missing_emails(export_df, updates)) == {
        "null_email_rows": 1
    }


def test_batch_merge_is_idempotent(spark, tmp_path):
    table = IncrementalValidatedTable(spark, str(tmp_path))
    customers_df = customers(spark, record("ann"))
    table.merge(
        "monday",
        make_events_df(spark, (FEBRUARY, 2.0), (MARCH, 2.0), (MARCH + 1, 2.0)),
        customers_df,
    )
    february_mtimes = get_parquet_mtimes(tmp_path / "data" / "period_start=2025-02-28")

    resent_df = make_events_df(
        spark, (MARCH, 1.0), (MARCH + 1, 3.0), (MARCH + 1, -9.0), (APRIL, 0.0)
    )
    with stopping_at(CommitLog, "add"):
        table.merge("tuesday", resent_df, customers_df)
    table.merge("tuesday", resent_df, customers_df)
    table.merge("tuesday", resent_df, customers_df)

    stored_df = table.read().selectExpr("unix_seconds(event_ts)", "x", "copies")
    expected = [
        (FEBRUARY, 2.0, 1),
        (MARCH, 1.0, 2),
        (MARCH + 1, 2.0, 2),
        (APRIL, 0.0, 1),
    ]
    assert collect_sorted_rows(stored_df) == expected
    assert table.merged_deliveries() == ["monday", "tuesday"]
    assert (
        february_mtimes
        and get_parquet_mtimes(tmp_path / "data" / "period_start=2025-02-28")
        == february_mtimes
    )


def test_rows_join_across_batches_and_late_duplicates_update_matches(spark, tmp_path):
    table = IncrementalCuratedTable(spark, str(tmp_path))
    customers_df = customers(spark, record("ann"))

    def collect_stored_rows():
        return collect_sorted_rows(table.read().select("distance_from_object", "x"))

    table.merge(
        "one",
        make_events_df(spark, (MARCH, 2.0)),
        readings(spark, (APRIL, "S1", 50)),
        customers_df,
    )
    assert collect_stored_rows() == []
    table.merge(
        "two",
        make_events_df(spark, (APRIL, 3.0)),
        readings(spark, (MARCH, "S1", 40)),
        customers_df,
    )
    assert collect_stored_rows() == [(40, 2.0), (50, 3.0)]

    third_batch = (
        "three",
        make_events_df(spark, (MARCH, 1.0)),
        readings(spark, (MARCH, "S1", 40)),
        customers_df,
    )
    with stopping_at(CommitLog, "add"):
        table.merge(*third_batch)
    table.merge(*third_batch)
    table.merge(*third_batch)
    assert collect_stored_rows() == [(40, 1.0), (40, 1.0), (50, 3.0)]


@pytest.mark.parametrize(
    "megabytes, period", [(100, "day"), (99, "week"), (14, "month")]
)
def test_chooses_shortest_period_that_meets_min_partition_size(
    spark, megabytes, period
):
    hundred_days_df = events(
        spark, *({"received_epoch": BASE_EPOCH + day * 86_400} for day in (0, 99))
    )
    with mock.patch.object(
        incremental, "estimated_bytes", return_value=megabytes << 20
    ):
        assert incremental.choose_partition_period(hundred_days_df) == period


def test_merge_rejects_mismatched_partition_period(spark, tmp_path):
    events_df = make_events_df(spark, (MARCH + 86_400, 2.0))
    customers_df = customers(spark, record("ann"))
    daily_table = IncrementalValidatedTable(spark, str(tmp_path))
    daily_table.merge("first", events_df, customers_df)
    with pytest.raises(ValueError, match="partitioned by day"):
        IncrementalValidatedTable(spark, str(tmp_path), period="month").merge(
            "again", events_df, customers_df
        )
    assert collect_sorted_rows(daily_table.read().select("copies")) == [(1,)]


def get_rewritten_partitions(mtimes_before, mtimes_after):
    return {
        file.parent.name for file, _ in mtimes_before.items() ^ mtimes_after.items()
    }


def test_late_row_rewrites_only_its_partition_once(spark, tmp_path):
    table = IncrementalValidatedTable(spark, str(tmp_path))
    customers_df = customers(spark, record("ann"))
    table.merge(
        "all",
        make_events_df(spark, *((MARCH + 3600 * hour, 2.0) for hour in range(96))),
        customers_df,
    )
    mtimes_before = get_parquet_mtimes(tmp_path / "data")
    all_mtimes_before = get_parquet_mtimes(tmp_path)
    table.merge("late", make_events_df(spark, (MARCH + 86_400, 1.0)), customers_df)

    assert get_rewritten_partitions(
        mtimes_before, get_parquet_mtimes(tmp_path / "data")
    ) == {"period_start=2025-03-02"}
    new_files = get_parquet_mtimes(tmp_path).keys() - all_mtimes_before.keys()
    assert sum(pq.read_metadata(file).num_rows for file in new_files) == 24 + 1
    assert collect_sorted_rows(table.read().groupBy("copies", "x").count()) == [
        (1, 2.0, 95),
        (2, 1.0, 1),
    ]


def test_merge_recovers_partition_left_in_staging_after_failure(spark, tmp_path):
    table = IncrementalValidatedTable(spark, str(tmp_path))
    customers_df = customers(spark, record("ann"))
    table.merge(
        "first", make_events_df(spark, (MARCH, 2.0), (MARCH + 1, 2.0)), customers_df
    )
    with stopping_at(CommitLog, "add"):
        table.merge("late", make_events_df(spark, (MARCH, 1.0)), customers_df)
    partition_dir = tmp_path / "data" / "period_start=2025-03-01"
    staging_dir = tmp_path / "data/.spark-staging-1"
    staging_dir.mkdir()
    partition_dir.rename(staging_dir / partition_dir.name)
    table.merge("next", make_events_df(spark), customers_df)
    assert collect_sorted_rows(table.read().select("copies", "x")) == [
        (1, 2.0),
        (2, 1.0),
    ]


def test_late_row_rejoins_only_its_timestamp_even_on_shared_device(spark, tmp_path):
    table = IncrementalCuratedTable(spark, str(tmp_path))
    customers_df = customers(spark, record("ann"), record("bo"))
    hourly_epochs = range(MARCH, MARCH + 3 * 86_400, 3600)
    events_df = events(
        spark,
        *((user, t, 2.0, 0.0, 1.0) for t in hourly_epochs for user in ("ann", "bo")),
    )
    table.merge(
        "all",
        events_df,
        readings(spark, *((t, "S1", 40) for t in hourly_epochs)),
        customers_df,
    )
    mtimes_before = get_parquet_mtimes(tmp_path / "curated")
    with mock.patch.object(incremental, "curate", wraps=curate) as curate_spy:
        table.merge(
            "late",
            make_events_df(spark, (MARCH + 86_400, 1.0)),
            readings(spark),
            customers_df,
        )

    assert curate_spy.call_args.args[0].count() == 3
    mtimes_after = get_parquet_mtimes(tmp_path / "curated")
    assert get_rewritten_partitions(mtimes_before, mtimes_after) == {
        "period_start=2025-03-02"
    }
    counts_df = table.read().groupBy("email", "x").count()
    assert collect_sorted_rows(counts_df) == [
        ("ann", 1.0, 1),
        ("ann", 2.0, 71),
        ("bo", 2.0, 72),
    ]


def test_incremental_join_broadcasts_only_late_timestamps(spark, tmp_path):
    table = IncrementalCuratedTable(spark, str(tmp_path))
    customers_df = customers(spark, record("ann"))
    table.merge(
        "one",
        make_events_df(spark, (MARCH, 2.0)),
        readings(spark, (MARCH, "S1", 40)),
        customers_df,
    )
    with mock.patch.object(
        incremental, "write_partitions", wraps=write_partitions
    ) as write_spy:
        table.merge(
            "late", make_events_df(spark, (MARCH, 1.0)), readings(spark), customers_df
        )

    plan = re.sub(r"#\d+L?", "", get_physical_plan(write_spy.call_args.args[0]))
    assert set(re.findall(r"BroadcastHashJoin \[(.*?)\]", plan)) == {"event_ts"}
    assert collect_sorted_rows(table.read().select("distance_from_object", "x")) == [
        (40, 1.0)
    ]


def test_merge_checks_consent_only_for_senders_in_batch(spark, tmp_path):
    table = IncrementalCuratedTable(spark, str(tmp_path))
    customers_df = customers(spark, record("ann", 5), record("ann", 3), record("bo"))
    with mock.patch.object(
        incremental, "release", wraps=incremental.release
    ) as release_spy:
        table.merge(
            "one", make_events_df(spark, (MARCH, 2.0)), readings(spark), customers_df
        )
    assert collect_sorted_rows(release_spy.call_args.args[1]) == [("ann", 3)]


def test_late_batch_reads_earlier_rows_only_to_find_join_matches(spark, tmp_path):
    table = IncrementalCuratedTable(spark, str(tmp_path))
    customers_df = customers(spark, record("ann"))
    table.merge(
        "one",
        make_events_df(spark, (MARCH, 2.0), (MARCH + 1, 2.0)),
        readings(spark),
        customers_df,
    )
    with (
        mock.patch.object(incremental, "curate", wraps=curate) as curate_spy,
        mock.patch.object(
            incremental, "_period_sizes", wraps=incremental._period_sizes
        ) as period_sizes_spy,
    ):
        table.merge(
            "late",
            make_events_df(spark),
            readings(spark, (MARCH, "S1", 40)),
            customers_df,
        )

    assert "Join" not in get_physical_plan(curate_spy.call_args.args[0])
    assert [call.args[0].count() for call in period_sizes_spy.call_args_list] == [1]
    assert collect_sorted_rows(table.read().select("distance_from_object", "x")) == [
        (40, 2.0)
    ]


def test_skips_sender_scan_when_consents_are_too_large_to_broadcast(
    spark, tmp_path, no_broadcast
):
    table = IncrementalCuratedTable(spark, str(tmp_path))
    customers_df = customers(spark, record("ann"))
    events_df = store(make_events_df(spark, (MARCH, 2.0)), str(tmp_path / "sent"))
    with mock.patch.object(
        incremental, "write_partitions", wraps=write_partitions
    ) as write_spy:
        table.merge("one", events_df, readings(spark), customers_df)
    assert get_physical_plan(write_spy.call_args_list[0].args[0]).count("FileScan") == 1


@pytest.mark.parametrize("mishap", ["lost note", "stop"])
def test_join_handles_nulls_and_duplicates_without_period_metadata(
    spark, tmp_path, no_broadcast, mishap
):
    table = IncrementalCuratedTable(spark, str(tmp_path))
    customers_df = customers(
        spark, record("ann"), record("ann"), record(None), record("bo", None)
    )
    input_events = [
        ("ann", MARCH),
        ("ann", MARCH),
        ("ann", None),
        (None, MARCH),
        ("bo", MARCH),
    ]
    input_events = events(
        spark, *((user, epoch, 2.0, 0.0, 1.0) for user, epoch in input_events)
    )
    readings_df = readings(
        spark, *[(MARCH, "S1", None)] * 2, (MARCH, None, 40), (None, "S1", 40)
    )
    table.merge("empty", events(spark), readings(spark), customers_df)
    if mishap == "stop":
        with stopping_at(incremental, "_period_sizes"):
            table.merge("events", input_events, readings(spark), customers_df)
    else:
        table.merge("events", input_events, readings(spark), customers_df)
        (tmp_path / "_kept_periods").unlink(missing_ok=True)
    table.merge("readings", events(spark), readings_df, customers_df)
    assert (
        collect_sorted_rows(table.read().select("email", "distance_from_object"))
        == [("ann", None)] * 8
    )


def test_backfill_overwrites_only_target_months_and_can_empty_them(spark, tmp_path):
    events_df = make_events_df(
        spark, (FEBRUARY, 3.0), (MARCH, -3.0), (MARCH, 1.0), (APRIL, 3.0)
    )
    readings_df = readings(
        spark, *((epoch, "S1", 40) for epoch in (FEBRUARY, MARCH, APRIL))
    )
    tables = (events_df, customers(spark, record("ann")), readings_df)
    path = str(tmp_path)
    backfill.write_by_month(curate(*tables), path)
    february_mtimes = get_parquet_mtimes(tmp_path / "month_start=2025-02-01")

    strict_settings = Settings(axis_min=-1.5, axis_max=1.5)
    for _ in range(2):
        backfill.backfill_months(
            *tables, path, date(2025, 3, 1), date(2025, 4, 1), strict_settings
        )
        stored_df = backfill.read_by_month(spark, path).select("month_start", "x")
        assert collect_sorted_rows(stored_df) == [
            (date(2025, 2, 1), 3.0),
            (date(2025, 3, 1), 1.0),
        ]
    assert (
        february_mtimes
        and get_parquet_mtimes(tmp_path / "month_start=2025-02-01") == february_mtimes
    )


@pytest.mark.parametrize(
    "step", [(StoredTable, "commit"), (CommitLog, "add")], ids=lambda s: s[1]
)
def test_consent_withdrawal_purges_events_from_files_even_after_failure(
    spark, tmp_path, step
):
    input_events = [("ann", FEBRUARY), ("bo", MARCH), ("bo", MARCH + 9), ("cy", MARCH)]
    input_events = events(
        spark, *((user, epoch, 0.0, 0.0, 1.0) for user, epoch in input_events)
    )
    table = ConsentedEvents(spark, str(tmp_path))
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_dirs = set(checkpoint_dir.iterdir())
    table.reconcile(
        input_events, customers(spark, record("ann"), record("bo"), record("cy", None))
    )

    updated_customers_df = customers(
        spark, record("ann", None), record("bo", MARCH + 9), record("cy")
    )
    with stopping_at(*step):
        table.reconcile(input_events, updated_customers_df)
    table.reconcile(input_events, updated_customers_df)

    assert collect_sorted_rows(
        table.change_log().filter("revision > 0").drop("revision")
    ) == [
        ("ann", to_micros(FEBRUARY), "deleted"),
        ("bo", to_micros(MARCH), "deleted"),
        ("cy", to_micros(MARCH), "inserted"),
    ]
    stored_df = spark.read.parquet(str(tmp_path / "data")).select(
        "user_email", "event_epoch"
    )
    assert collect_sorted_rows(stored_df) == [("bo", MARCH + 9), ("cy", MARCH)]
    assert table.reconcile(input_events, updated_customers_df).isEmpty()
    for directory in [tmp_path, *set(checkpoint_dir.iterdir()) - existing_dirs]:
        for file in get_parquet_mtimes(directory):
            rows = pq.ParquetFile(file).read().to_pylist()
            assert not any("x" in row and row["user_email"] == "ann" for row in rows)
