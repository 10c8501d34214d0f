"""Tests comparing block-based and pruning operators with naive reference implementations."""

import random
from collections import Counter
from unittest import mock

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from stridesieve.analytics.clipping import compute_sigma_clipped_limits
from stridesieve.operators.components import find_connected_components
from stridesieve.operators.timeline import (
    BLOCK_SECONDS,
    aggregate_as_of,
    with_rolling_aggregates,
    sessionize,
)
from stridesieve.quality import ownership
from stridesieve.quality.ownership import suggest_owners
from stridesieve.queries.analytics import CLIPPED_MOTION_LIMITS_SQL
from stridesieve.queries.inputs import read_valid_events
from tests.compare import assert_results_equal, collect_sorted_rows, run_sql
from tests.frames import BASE_EPOCH, customers, events, make_df, readings

POINT_SCHEMA = "key string, epoch bigint"

block_boundary_epochs = st.builds(
    lambda block, offset: block * BLOCK_SECONDS + offset,
    st.integers(-1, 2),
    st.sampled_from(
        [-600, -301, -300, -299, -59, -1, 0, 1, 58, 59, 299, 300, 598, 1800]
    ),
)
timelines = st.sets(
    st.tuples(st.sampled_from("abcd"), block_boundary_epochs), min_size=30, max_size=90
)
few_examples = settings(max_examples=4, deadline=None, database=None, derandomize=True)


def make_points_df(spark, points):
    return make_df(spark, POINT_SCHEMA, list(points)).withColumn("n", lit(1))


@few_examples
@given(timelines)
def test_rolling_window_spans_block_boundaries(spark, points):
    points_df = make_df(spark, POINT_SCHEMA, list(points))
    result_df = with_rolling_aggregates(
        points_df, ["key"], "epoch", (59, 0), n=F.count("*")
    )
    expected = [
        (k, t, sum((k, t - lag) in points for lag in range(60))) for k, t in points
    ]
    assert collect_sorted_rows(result_df) == sorted(expected)


@few_examples
@given(timelines, timelines)
def test_running_totals_carry_across_blocks(spark, probes, points):
    probes_df = make_df(spark, POINT_SCHEMA, list(probes))
    result_df = aggregate_as_of(
        probes_df, make_points_df(spark, points), "key", "epoch", F.sum
    )
    expected = [
        (k, t, sum(k == j and s <= t for j, s in points) or None) for k, t in probes
    ]
    assert collect_sorted_rows(result_df) == sorted(expected)


@few_examples
@given(timelines, st.sampled_from([300, 2000, 4000]))
def test_sessions_merge_across_block_boundaries(spark, points, gap):
    expected = []
    for key, epoch in sorted(points):
        if expected and expected[-1][0] == key and epoch - expected[-1][2] < gap:
            _, start, _, count = expected.pop()
            expected.append((key, start, epoch, count + 1))
        else:
            expected.append((key, epoch, epoch, 1))
    result_df = sessionize(
        make_points_df(spark, points), "key", "epoch", gap, F.sum("n").alias("n")
    )
    assert collect_sorted_rows(result_df) == expected


def test_connected_components_of_long_chain_and_star(spark):
    chain = random.Random(3).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((2000, leaf) for leaf in range(1000, 1100)),
        (7, 7),
    ]
    roots_df = find_connected_components(make_df(spark, "a bigint, b bigint", edges))
    star = [(node, 1000) for node in [*range(1001, 1100), 2000]]
    assert collect_sorted_rows(roots_df) == [(node, 0) for node in range(1, 200)] + star


def test_suggested_owners_match_brute_force_with_many_concurrent_users(spark):
    rng = random.Random(5)
    phones = {
        f"user{n:02d}": set(rng.sample(range(80), rng.randint(5, 60)))
        for n in range(40)
    }
    devices = {
        f"D{n:02d}": set(rng.sample(range(90), rng.randint(8, 40))) for n in range(30)
    }
    expected = []
    for serial, device_times in devices.items():
        overlaps = Counter(
            {user: len(device_times & times) for user, times in phones.items()}
        )
        ((user, count),) = overlaps.most_common(1)
        if count >= 10:
            expected.append((serial, user, count, len(device_times)))
    owners_df = suggest_owners(
        events(
            spark,
            *((user, BASE_EPOCH + t) for user, times in phones.items() for t in times),
        ),
        customers(spark),
        readings(
            spark,
            *(
                (BASE_EPOCH + t, serial)
                for serial, times in devices.items()
                for t in times
            ),
        ),
    )
    assert collect_sorted_rows(owners_df) == expected


def test_owner_search_prunes_most_pairs_when_owner_sorts_last(spark):
    rng = random.Random(6)
    phones = {f"user{n:03d}": set(rng.sample(range(300), 150)) for n in range(500)}
    phones["zoe"] = set(range(5, 300))
    with mock.patch.object(ownership, "_meetings", wraps=ownership._meetings) as spy:
        owners_df = suggest_owners(
            events(
                spark,
                *(
                    (user, BASE_EPOCH + t)
                    for user, times in phones.items()
                    for t in times
                ),
            ),
            customers(spark),
            readings(spark, *((BASE_EPOCH + t, "D") for t in range(300))),
        )
    assert collect_sorted_rows(owners_df) == [("D", "zoe", 295, 300)]
    cooccurrence_dfs = (ownership._meetings(*call.args) for call in spy.call_args_list)
    total_pairs = sum(map(len, phones.values()))
    assert (
        sum(df.agg(F.sum("hits")).first()[0] for df in cooccurrence_dfs)
        < total_pairs / 8
    )


def test_sigma_clipping_matches_reference_sql_for_high_volume_users(spark, small_dir):
    limits_df = compute_sigma_clipped_limits(
        read_valid_events(spark, small_dir), max_gathered=50
    )
    assert_results_equal(limits_df, run_sql(small_dir, CLIPPED_MOTION_LIMITS_SQL))
