"""Check that sketches and samples stay within their error bounds relative to exact results."""

from collections import Counter

import numpy as np
import pytest

from stridesieve.quality.events import estimate_axis_quantiles
from stridesieve.quality.profiles import estimate_from_sketches, monthly_sketches
from stridesieve.quality.sampling import sample_by_verdict
from stridesieve.queries.curation import approx_curated_profile
from stridesieve.queries.monitoring import approx_axis_quantiles
from stridesieve.queries.stages_sql import TABLE_CTES
from stridesieve.queries.validation import validation_audit_sample
from tests.compare import collect_sorted_rows, run_sql
from tests.frames import NAN, events


def collect_row_counts(rows):
    """Count the occurrences of each row, treating NaN values as equal."""
    return Counter(
        tuple("NaN" if value != value else value for value in row) for row in rows
    )


def test_quantile_rank_error_is_within_half_per_mille(spark, data_dir):
    estimates = approx_axis_quantiles(spark, data_dir).collect()
    for axis in "xyz":
        sql = f"SELECT {axis} FROM accelerometer WHERE isfinite({axis})"
        values = run_sql(data_dir, sql)[0].to_numpy()
        rows = [row for row in estimates if row.axis == axis]
        assert len(rows) == (7 if len(values) else 0)
        for _, per_mille, count, quantile in rows:
            assert count == len(values) and quantile in values
            assert (values < quantile).sum() <= (per_mille + 0.5) / 1000 * count + 1
            assert (values <= quantile).sum() >= (per_mille - 0.5) / 1000 * count - 1


def test_quantiles_are_accurate_with_skewed_partitions(spark):
    skewed_df = spark.range(200_000, numPartitions=20).filter(
        "id < 50000 OR id % 100 = 0"
    )
    values = np.array([row.id for row in skewed_df.collect()])
    estimates_df = estimate_axis_quantiles(
        skewed_df.selectExpr("double(id) x", "double(NULL) y", "0D z")
    )
    rows = estimates_df.filter("axis = 'x'").collect()
    assert len(rows) == 7
    for _, per_mille, count, quantile in rows:
        assert count == len(values)
        assert (values <= quantile).sum() == pytest.approx(
            per_mille / 1000 * count, abs=14
        )


def test_axis_without_finite_values_has_no_quantiles(spark):
    events_df = events(
        spark, ("ann", 1, NAN, None, 2.0), (None, None, float("-inf"), None, NAN)
    )
    assert collect_sorted_rows(
        estimate_axis_quantiles(events_df, per_milles=[500])
    ) == [("z", 500, 1, 2.0)]


def test_monthly_sketches_approximate_exact_profile(spark, data_dir):
    sql = f"""{TABLE_CTES}
        SELECT coalesce(period, 'all'), count(*),
               count(DISTINCT serial_number), count(DISTINCT email)
        FROM (SELECT *, strftime(event_ts, '%Y-%m') AS period FROM curated)
        GROUP BY ROLLUP (period)"""
    approx_rows = collect_sorted_rows(approx_curated_profile(spark, data_dir))
    exact_rows = collect_sorted_rows(run_sql(data_dir, sql))
    assert [row[:2] for row in approx_rows] == [row[:2] for row in exact_rows]
    for approx_row, exact_row in zip(approx_rows, exact_rows):
        assert approx_row[2:] == pytest.approx(exact_row[2:], rel=0.05, abs=2)


def test_merged_sketches_count_distinct_devices_across_months(spark):
    curated_df = spark.range(300_000).selectExpr(
        "timestamp_seconds(id * 25) AS event_ts",
        "string(id % 100000) AS serial_number",
        "'' AS email",
    )
    overall = (
        estimate_from_sketches(monthly_sketches(curated_df))
        .filter("event_month = 'all'")
        .first()
    )
    assert (
        overall.approx_devices == pytest.approx(100_000, rel=0.03)
        and overall.approx_users == 1
    )


def test_audit_sample_has_up_to_100_source_rows_per_verdict(spark, data_dir):
    sql = f"""{TABLE_CTES}
        SELECT verdict, count(*) OVER (PARTITION BY verdict), * EXCLUDE verdict FROM verdicts"""
    population = collect_sorted_rows(run_sql(data_dir, sql))
    sample = collect_sorted_rows(validation_audit_sample(spark, data_dir))
    assert collect_row_counts(sample) <= collect_row_counts(population)
    assert Counter(row[0] for row in sample) == {
        row[0]: min(row[1], 100) for row in population
    }


def test_sampling_is_uniform_and_depends_only_on_seed(spark):
    half_duplicates_df = spark.range(4000).selectExpr(
        "'ann' AS user_email",
        "greatest(id, 1999) AS event_epoch",
        "0D x",
        "0D y",
        "1D z",
    )

    def sample_epochs(seed, num_partitions=1):
        df = half_duplicates_df.selectExpr("*", "'kept' AS verdict").repartition(
            num_partitions
        )
        return np.sort(
            [row.event_epoch for row in sample_by_verdict(df, 1000, seed).collect()]
        )

    sample = sample_epochs(seed=1)
    assert 440 < (sample == 1999).sum() < 560 and 200 < (sample >= 3000).sum() < 300
    assert (sample == sample_epochs(seed=1, num_partitions=5)).all() and (
        sample != sample_epochs(seed=2)
    ).any()
