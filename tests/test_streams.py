"""Test that streaming results are unaffected by batch boundaries, failures and restarts."""

import os
import random
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from functools import partial
from itertools import pairwise
from unittest import mock

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from stridesieve import Settings
from stridesieve.operators import customer_records
from stridesieve.queries import streams
from stridesieve.queries.stages_sql import TABLE_CTES
from stridesieve.schemas import FEEDS, TABLE_SCHEMAS
from stridesieve.sources.stored_table import CommitLog
from stridesieve.streaming import customers as customer_streams
from stridesieve.streaming import events as event_streams
from stridesieve.streaming.customers import CustomerStream, LiveConsentStream
from stridesieve.streaming.devices import DeviceInactivityStream
from stridesieve.streaming.events import (
    CuratedStream,
    HourlyQualityStream,
    SessionStream,
    ValidatedStream,
)
from stridesieve.streaming.landing import LandingIngestJob
from stridesieve.streaming.runtime import start_append_stream
from tests.compare import assert_results_equal, collect_sorted_rows, run_sql
from tests.frames import (
    BASE_EPOCH,
    make_arrow_table,
    format_device_time,
    configured,
    customers,
    to_micros,
    get_parquet_mtimes,
    get_physical_plan,
    record,
    stopping_at,
)

SECONDS_PER_DAY = 86_400

# Candidate rows a stream may keep when duplicates of an event have conflicting values.
CANDIDATE_QUERIES = {
    "stream_validated": f"{TABLE_CTES} SELECT user_email, event_ts, x, y, z FROM admitted_events",
    "stream_curated": f"""{TABLE_CTES}
        SELECT user_email, serial_number, event_ts, distance_from_object, x, y, z
        FROM admitted_events JOIN links USING (email) JOIN readings r USING (serial_number)
        WHERE sensor_ts = event_ts AND r.received_epoch - event_epoch BETWEEN 0 AND 86399""",
}


class StreamHarness:
    """Write test files to an input directory and create streaming jobs that read from it."""

    def __init__(self, spark, base_dir):
        self.spark = spark
        self.folder = base_dir / "inbox"
        self.output_dir = base_dir / "out"
        for table in TABLE_SCHEMAS:
            (self.folder / table).mkdir(parents=True)

    def job(self, job_class, *customer_rows):
        tables = [customers(self.spark, *customer_rows)] if customer_rows else []
        return job_class(self.spark, str(self.folder), str(self.output_dir), *tables)

    def deliver(self, table, *rows):
        name = f"{len(os.listdir(self.folder / table))}.parquet"
        pq.write_table(make_arrow_table(TABLE_SCHEMAS[table], rows), self.folder / name)
        (self.folder / name).rename(self.folder / table / name)


@pytest.fixture
def inbox(spark, tmp_path):
    return StreamHarness(spark, tmp_path)


def make_event(second, received, x=0.0):
    return (
        "ann",
        None if second is None else BASE_EPOCH + second,
        x,
        0.0,
        1.0,
        BASE_EPOCH + received,
    )


def make_reading(second, received, distance=50, serial="S1"):
    return (
        format_device_time(BASE_EPOCH + second),
        serial,
        distance,
        BASE_EPOCH + received,
    )


def edit(update_id, consent, edited, received):
    metadata = {
        "update_id": update_id,
        "last_update_date": edited,
        "received_epoch": BASE_EPOCH + received,
    }
    return record("ann", consent, **metadata)


def spy_on(target, name):
    """Patch a function or method to record its calls while still running the original."""
    return mock.patch.object(
        target, name, autospec=True, side_effect=getattr(target, name)
    )


def assert_one_candidate_per_key(result, candidates):
    """Assert that each key appears exactly once, with the x, y and z values of one candidate row."""
    result, candidates = collect_sorted_rows(result), set(
        collect_sorted_rows(candidates)
    )
    keys = {row[:-3] for row in candidates}
    assert len(result) == len(keys) and {row[:-3] for row in result} == keys
    assert set(result) <= candidates


def assert_right(spark, data_dir, name):
    result = getattr(streams, name)(spark, data_dir)
    if name in CANDIDATE_QUERIES:
        assert_one_candidate_per_key(result, run_sql(data_dir, CANDIDATE_QUERIES[name]))
    else:
        assert_results_equal(
            result, run_sql(data_dir, getattr(streams, f"{name.upper()}_SQL"))
        )


@pytest.mark.parametrize("name", CANDIDATE_QUERIES)
def test_deduplication_keeps_one_candidate_per_key(spark, data_dir, name):
    assert_right(spark, data_dir, name)


def test_results_are_independent_of_batch_boundaries(
    spark, awkward_dir, no_broadcast, monkeypatch
):
    def write_random_batches(tables, input_dir):
        tables = {name: df.toArrow() for name, df in tables.items()}
        arrival_times = [
            t for table in tables.values() for t in table["received_epoch"].to_pylist()
        ]
        boundaries = sorted(random.Random(1).sample(sorted(arrival_times), 5))
        for batch_id, (start, end) in enumerate(
            pairwise([min(arrival_times), *boundaries, max(arrival_times) + 1])
        ):
            in_batch = (pc.field("received_epoch") >= start) & (
                pc.field("received_epoch") < end
            )
            for name, table in tables.items():
                os.makedirs(f"{input_dir}/{name}", exist_ok=True)
                pq.write_table(
                    table.filter(in_batch), f"{input_dir}/{name}/{batch_id}.parquet"
                )
            yield batch_id

    monkeypatch.setattr(streams, "arrive_in_order", write_random_batches)
    query_names = {name for name in vars(streams) if name.startswith("stream_")} - {
        "stream_landing_load"
    }
    with ThreadPoolExecutor() as pool:
        list(pool.map(partial(assert_right, spark, awkward_dir), query_names))


def test_hot_key_appearing_after_start_is_spread_across_partitions(
    spark, inbox, no_broadcast
):
    admitted_df = inbox.job(
        ValidatedStream, record("ann", BASE_EPOCH + 1000)
    )._admitted()
    partition_ids_df = admitted_df.selectExpr(
        "event_epoch", "spark_partition_id() AS task"
    )
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with configured(spark, {"spark.sql.shuffle.partitions": "16", **no_coalesce_conf}):
        query = start_append_stream(
            partition_ids_df, str(inbox.output_dir), "placed", every="200 milliseconds"
        )
    try:
        inbox.deliver(
            "accelerometer", *(make_event(second, second) for second in range(5000))
        )
        query.processAllAvailable()
    finally:
        query.stop()
    rows = spark.read.parquet(f"{inbox.output_dir}/placed").collect()
    assert sorted(row.event_epoch - BASE_EPOCH for row in rows) == list(
        range(1000, 5000)
    )
    assert max(Counter(row.task for row in rows).values()) < len(rows) / 3.5


@pytest.mark.parametrize("flood_guard", [False, True])
def test_running_stream_validates_and_quarantines_events(spark, inbox, flood_guard):
    job = replace(inbox.job(ValidatedStream, record("ann")), flood_guard=flood_guard)
    queries = job.start(every="200 milliseconds")
    try:
        for rows in (
            [
                make_event(0, 0),
                make_event(9, 5),
                make_event(None, 5),
                make_event(SECONDS_PER_DAY - 1, SECONDS_PER_DAY - 1),
            ],
            [
                make_event(0, SECONDS_PER_DAY - 1, x=-1.0),
                make_event(1, SECONDS_PER_DAY),
                make_event(2, SECONDS_PER_DAY + 2),
            ],
        ):
            inbox.deliver("accelerometer", *rows)
            for query in queries:
                query.processAllAvailable()
        assert ("MapInArrow" in get_physical_plan(queries[0])) == flood_guard
    finally:
        for query in queries:
            query.stop()
    valid_df = job.read().selectExpr(f"unix_seconds(event_ts) - {BASE_EPOCH}", "x")
    assert collect_sorted_rows(valid_df) == [
        (0, 0.0),
        (1, 0.0),
        (SECONDS_PER_DAY - 1, 0.0),
    ]
    reasons_df = spark.read.parquet(f"{inbox.output_dir}/set_aside").select("reason")
    assert collect_sorted_rows(reasons_df) == [("future",), ("late",), ("untimed",)]


def test_either_side_of_join_can_arrive_almost_a_day_late(inbox):
    job = inbox.job(CuratedStream, record("ann"))
    last_second = SECONDS_PER_DAY - 1
    inbox.deliver(
        "accelerometer", make_event(0, 0), make_event(last_second, last_second)
    )
    inbox.deliver(
        "step_trainer",
        make_reading(1, 1, 51),
        make_reading(last_second, last_second, 52),
    )
    job.catch_up()
    inbox.deliver("accelerometer", make_event(0, last_second))
    job.catch_up()
    inbox.deliver("accelerometer", make_event(1, last_second))
    inbox.deliver(
        "step_trainer",
        make_reading(0, last_second, 50),
        make_reading(1, last_second, 51),
        make_reading(0, SECONDS_PER_DAY, 99),
    )
    job.catch_up()
    assert collect_sorted_rows(job.read().select("distance_from_object")) == [
        (50,),
        (51,),
        (52,),
    ]


def test_join_state_retains_only_last_day_of_backlog(inbox):
    job = inbox.job(CuratedStream, record("ann"))
    hourly_offsets = range(0, 500 * SECONDS_PER_DAY, 3600)
    inbox.deliver(
        "accelerometer", *(make_event(second, second) for second in hourly_offsets)
    )
    inbox.deliver(
        "step_trainer", *(make_reading(second, second) for second in hourly_offsets)
    )
    job.catch_up()
    assert job.read().count() == len(hourly_offsets)
    state_paths = set(inbox.output_dir.rglob("*")) - set(
        (inbox.output_dir / "curated").rglob("*")
    )
    assert sum(file.stat().st_size for file in state_paths if file.is_file()) < 50_000
    buffered_files = get_parquet_mtimes(inbox.output_dir / "waiting")
    assert sum(pq.read_metadata(file).num_rows for file in buffered_files) == 2 * 24


@pytest.mark.parametrize("flood_guard", [False, True])
def test_join_tolerates_lagging_feed_and_failed_batch(inbox, flood_guard):
    job = replace(inbox.job(CuratedStream, record("ann")), flood_guard=flood_guard)
    duplicates = (
        make_event(0, 0, x=2.0),
        make_event(0, 0, x=1.5),
        make_event(0, 1, x=1.0),
    )
    inbox.deliver(
        "accelerometer",
        *duplicates,
        make_event(3 * SECONDS_PER_DAY, 3 * SECONDS_PER_DAY),
    )
    inbox.deliver("step_trainer", make_reading(0, 0, 50))
    job.catch_up()
    inbox.deliver(
        "step_trainer",
        make_reading(0, 1, 50),
        make_reading(0, 1, 51),
        make_reading(3 * SECONDS_PER_DAY, 3 * SECONDS_PER_DAY),
    )
    with stopping_at(event_streams, "store", after_calls=1):
        job.catch_up()
    job.catch_up()
    matched_df = job.read().select("distance_from_object", "x")
    assert collect_sorted_rows(matched_df) == [(50, 0.0), (50, 2.0), (51, 2.0)]


def test_join_prepares_customers_once_and_samples_each_batch_once(
    spark, inbox, no_broadcast
):
    job = inbox.job(CuratedStream, record("ann"))
    with (
        spy_on(event_streams, "earliest_consents") as consents_spy,
        spy_on(type(job.customers), "sample") as sample_spy,
        spy_on(event_streams, "store") as store_spy,
    ):
        for seconds in (range(2000), range(2000, 4000)):
            inbox.deliver(
                "accelerometer", *(make_event(second, second) for second in seconds)
            )
            inbox.deliver(
                "step_trainer", *(make_reading(second, second) for second in seconds)
            )
            job.catch_up()
    assert (consents_spy.call_count, sample_spy.call_count) == (1, 2)
    assert all(
        "_piece" in get_physical_plan(call.args[0])
        for call in store_spy.call_args_list[-2:]
    )
    assert job.read().count() == 4000


@pytest.mark.parametrize("enforced", [True, False])
def test_join_matches_once_per_device_despite_nulls_and_duplicates(inbox, enforced):
    customer_rows = [
        record("ann"),
        record("ann"),
        record("ann", None, "S2"),
        record("ann", serial=None),
    ]
    job = inbox.job(CuratedStream, *customer_rows, record(None), record("bo", None))
    job = replace(job, settings=Settings(enforce_consent=enforced))
    inbox.deliver("accelerometer")
    job.catch_up()
    event_rows = [
        (user, *make_event(0, 0)[1:]) for user in ("ann", "ann", "bo", "cy", None)
    ]
    inbox.deliver("accelerometer", *event_rows, make_event(None, 0))
    inbox.deliver(
        "step_trainer",
        *(make_reading(0, 0, None, serial) for serial in ("S1", "S1", "S2", None)),
    )
    job.catch_up()
    expected = [("ann", "S1"), ("ann", "S2")] + ([] if enforced else [("bo", "S1")])
    assert collect_sorted_rows(job.read().select("email", "serial_number")) == expected


def test_restarted_job_joins_against_its_own_customer_snapshot(inbox):
    for second, consent in enumerate([0, None]):
        job = inbox.job(CuratedStream, record("ann", consent))
        inbox.deliver("accelerometer", make_event(second, second))
        inbox.deliver("step_trainer", make_reading(second, second))
        job.catch_up()
    assert collect_sorted_rows(job.read().select("event_ts")) == [
        (to_micros(BASE_EPOCH),)
    ]


def test_hourly_counts_are_correct_after_batch_retry(inbox):
    job = inbox.job(HourlyQualityStream, record("ann", BASE_EPOCH + 1))
    inbox.deliver("accelerometer", make_event(0, 0), make_event(1, 1))
    job.catch_up()
    inbox.deliver(
        "accelerometer", make_event(2, 4000, x=None), make_event(3600, 4000, x=9.0)
    )
    with stopping_at(CommitLog, "add"):
        job.catch_up()
    job.catch_up()
    expected = [
        (to_micros(BASE_EPOCH), 3, 1, 0, 0, 1, 1),
        (to_micros(BASE_EPOCH + 3600), 1, 0, 1, 0, 0, 0),
    ]
    assert collect_sorted_rows(job.read()) == expected


def test_late_event_merges_two_sessions(inbox):
    job = inbox.job(SessionStream, record("ann"))
    inbox.deliver(
        "accelerometer", make_event(0, 0), make_event(598, 598), make_event(898, 898)
    )
    job.catch_up()
    assert job.read().count() == 3
    inbox.deliver(
        "accelerometer",
        make_event(299, SECONDS_PER_DAY),
        make_event(598, SECONDS_PER_DAY),
    )
    with stopping_at(CommitLog, "add"):
        job.catch_up()
    job.catch_up()
    assert collect_sorted_rows(job.read()) == [
        ("ann", to_micros(BASE_EPOCH), to_micros(BASE_EPOCH + 598), 3),
        ("ann", to_micros(BASE_EPOCH + 898), to_micros(BASE_EPOCH + 898), 1),
    ]


def test_stale_update_is_counted_once_and_overwrites_nothing(spark, inbox):
    job = replace(inbox.job(CustomerStream, record("ann", 1)), merge_every=2)
    table_path = inbox.output_dir / "customers" / "data"
    inbox.deliver("customer_updates", edit(1, consent=None, edited=20, received=0))
    job.catch_up()
    merged_mtimes = get_parquet_mtimes(table_path)

    inbox.deliver("customer_updates", edit(2, consent=5, edited=10, received=1))
    with stopping_at(CommitLog, "add"):
        job.catch_up()
    job.catch_up()
    assert collect_sorted_rows(job.read()) == [("ann", "S1", None, to_micros(20), 2)]
    assert merged_mtimes.items() < get_parquet_mtimes(table_path).items()

    inbox.deliver(
        "customer_updates", edit(3, consent=7, edited=30, received=2) | {"email": "bo"}
    )
    job.catch_up()
    assert collect_sorted_rows(job.read().select("email", "updates_seen")) == [
        ("ann", 2),
        ("bo", 1),
    ]
    assert spark.read.parquet(str(table_path)).count() == 2


def test_consent_withdrawal_blocks_events_from_its_arrival_time(inbox):
    job = inbox.job(LiveConsentStream, record("ann"))
    inbox.deliver("customer_updates", edit(1, consent=None, edited=20, received=10))
    inbox.deliver("accelerometer", make_event(0, 9), make_event(1, 10))
    job.catch_up()
    stale_update = edit(2, 0, edited=15, received=11)
    renewal_update = edit(3, 0, edited=30, received=13)
    inbox.deliver("customer_updates", stale_update, renewal_update)
    inbox.deliver("accelerometer", make_event(2, 12), make_event(3, 13))
    with stopping_at(customer_streams, "store", after_calls=1):
        job.catch_up()
    job.catch_up()
    assert collect_sorted_rows(job.read().select("event_ts")) == [
        (to_micros(BASE_EPOCH),),
        (to_micros(BASE_EPOCH + 3),),
    ]


def test_consent_filter_computes_senders_once_and_salts_hot_timestamp(
    inbox, no_broadcast
):
    job = inbox.job(LiveConsentStream, record("ann"))
    inbox.deliver(
        "accelerometer", *(make_event(second, 5000) for second in range(5000))
    )
    with spy_on(customer_records, "lookup_join") as join_spy:
        job.catch_up()
    senders_call, decisions_call = join_spy.call_args_list
    assert "Aggregate" not in get_physical_plan(senders_call.args[1])
    (hot_keys_df,) = decisions_call.kwargs["known_hot"]
    assert hot_keys_df.first()["_pieces"] > 4
    assert job.read().count() == 5000


def test_consent_filter_keeps_duplicates_and_skips_invalid_rows_and_empty_batches(
    inbox, no_broadcast
):
    job = inbox.job(LiveConsentStream, record("ann"), record("ann"), record(None))
    inbox.deliver("accelerometer")
    job.catch_up()
    event_rows = [(user, *make_event(0, 0)[1:]) for user in ("ann", "ann", "bo", None)]
    inbox.deliver(
        "accelerometer",
        *event_rows,
        make_event(None, 0),
        make_event(1, 1, x=None),
        make_event(2, 2)[:-1],
    )
    inbox.deliver(
        "customer_updates", edit(1, consent=0, edited=1, received=0) | {"email": None}
    )
    job.catch_up()
    assert (
        collect_sorted_rows(job.read().select("user_email", "event_ts"))
        == [("ann", to_micros(BASE_EPOCH))] * 2
    )


def test_update_log_stays_bounded_across_batches_and_failed_compaction(inbox):
    job = replace(inbox.job(LiveConsentStream, record("ann")), fold_every=3)
    log_sizes = []
    for n in range(20):
        # Each update arrives before the next batch's event, and every other update withdraws consent.
        inbox.deliver(
            "customer_updates", edit(n, n % 2 or None, edited=n, received=10 * n + 5)
        )
        inbox.deliver("accelerometer", make_event(n, 10 * n))
        if n == 8:
            with stopping_at(customer_streams, "store", after_calls=2):
                job.catch_up()
        job.catch_up()
        log_df = job.known_edits(n)
        log_sizes.append((len(log_df.inputFiles()), log_df.count()))
    assert log_sizes[3:] == [(2, 3), (3, 4), (4, 5)] * 5 + [(2, 3), (3, 4)]
    assert collect_sorted_rows(job.read().select("event_ts")) == [
        (to_micros(BASE_EPOCH + n),) for n in range(0, 20, 2)
    ]


def test_inactivity_alert_opens_after_thirty_days_and_closes_on_next_reading(inbox):
    job = inbox.job(DeviceInactivityStream)
    inbox.deliver(
        "step_trainer",
        make_reading(0, 0),
        make_reading(0, 30 * SECONDS_PER_DAY, serial=None),
    )
    job.catch_up()
    assert collect_sorted_rows(job.read()) == []
    inbox.deliver(
        "step_trainer", make_reading(0, 30 * SECONDS_PER_DAY + 1, serial=None)
    )
    job.catch_up()
    assert collect_sorted_rows(job.read()) == [("S1", to_micros(BASE_EPOCH), None)]
    inbox.deliver("step_trainer", make_reading(0, 31 * SECONDS_PER_DAY))
    job.catch_up()
    assert collect_sorted_rows(job.read()) == [
        ("S1", to_micros(BASE_EPOCH), to_micros(BASE_EPOCH + 31 * SECONDS_PER_DAY))
    ]


def test_each_landing_file_is_ingested_once_regardless_of_mtime(inbox):
    job = inbox.job(LandingIngestJob)
    feed_dir = inbox.folder / FEEDS[1].name
    (feed_dir / "new one+.json").write_text('{"user": "ann", "timestamp": 1}\n\n{}\n')
    job.catch_up()
    (feed_dir / "old.json").write_text("{}\n")
    os.utime(feed_dir / "old.json", (BASE_EPOCH, BASE_EPOCH))
    job.catch_up()
    job.catch_up()
    assert collect_sorted_rows(job.read().drop("feed")) == [
        ("new one+.json", 2, 1),
        ("old.json", 1, 1),
    ]
