"""Validate models using reference fits, held-out accuracy and injected faults."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import desc, expr

from stridesieve.models import activity, distance, faults
from stridesieve.operators.alignment import build_curated_points
from stridesieve.queries import models
from stridesieve.queries.inputs import read_valid_events, read_sensor_tables
from stridesieve.queries.stages_sql import TABLE_CTES
from stridesieve.sources.tables import read_table
from tests.compare import assert_results_equal, collect_sorted_rows, run_sql
from tests.frames import BASE_EPOCH, customers, events, readings, record

OCTOBER_START_EPOCH = 1_759_276_800


def test_regression_matches_numpy_least_squares(spark, data_dir):
    sql = f"""{TABLE_CTES}
        SELECT 1 AS one, x, y, z, magnitude,
               distance - avg(distance) OVER (PARTITION BY serial_number) AS swing
        FROM points"""
    points = run_sql(data_dir, sql).to_pandas().to_numpy()
    count, *fit_result = models.distance_regression(spark, data_dir).first()
    assert count == len(points)
    if count:
        coefficients, (rss,), *_ = np.linalg.lstsq(
            points[:, :-1], points[:, -1], rcond=None
        )
        assert fit_result == pytest.approx(
            [*coefficients, np.sqrt(rss / count)], abs=1e-7
        )
    else:
        assert fit_result == [None] * 6


def test_regression_returns_nulls_for_collinear_features(spark):
    points_df = spark.range(50).selectExpr(
        "'S1' AS serial_number",
        "sin(id) AS x",
        "2 * sin(id) + 1 AS y",
        "cos(id) AS z",
        "id / 9 AS magnitude",
        "int(id) AS distance_from_object",
    )
    assert collect_sorted_rows(distance.fit_swing(points_df)) == [(50, *[None] * 6)]


def test_clusters_cover_all_eligible_minutes_with_low_inertia(spark, data_dir):
    sql = f"""{TABLE_CTES}
        SELECT user_email, date_trunc('minute', event_ts) AS minute_start,
               avg(magnitude) AS mean_magnitude, stddev_pop(magnitude) AS sd_magnitude
        FROM valid_events GROUP BY ALL HAVING count(*) >= 10"""
    clustered = models.motion_clusters(spark, data_dir).toArrow()
    assert_results_equal(clustered.drop_columns("cluster_id"), run_sql(data_dir, sql))
    cluster_ids = clustered["cluster_id"].to_numpy()
    assert set(cluster_ids) <= {0, 1, 2, 3}
    if len(cluster_ids) >= 500:
        features = (
            clustered.select(["mean_magnitude", "sd_magnitude"]).to_pandas().to_numpy()
        )
        centroids = np.array(
            [features[cluster_ids == cluster].mean(axis=0) for cluster in range(4)]
        )
        sq_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
        assert (sq_distances.argmin(axis=1) == cluster_ids).mean() >= 0.97
        assert (
            sq_distances[np.arange(len(cluster_ids)), cluster_ids].mean()
            <= 0.4 * features.var(axis=0).sum()
        )


def test_every_held_out_point_has_finite_prediction(spark, data_dir):
    sql = f"""{TABLE_CTES}
        SELECT email, serial_number, event_ts, distance AS distance_from_object
        FROM points WHERE epoch(event_ts) % 5 = 0"""
    predictions = models.distance_prediction(spark, data_dir).toArrow()
    assert_results_equal(
        predictions.drop_columns("predicted_distance"), run_sql(data_dir, sql)
    )
    assert np.isfinite(predictions["predicted_distance"].to_numpy()).all()


def test_distance_model_beats_device_mean_baseline_without_target_leakage(
    spark, medium_dir
):
    points_df = build_curated_points(*read_sensor_tables(spark, medium_dir))
    predictions_df = distance.predict_held_out(points_df)
    metrics = distance.evaluate_predictions(predictions_df).first()
    assert (
        metrics.held_out_points > 1000
        and metrics.model_error < 0.7 * metrics.yardstick_error
    )

    masked_distance = expr("if(event_epoch % 5 = 0, 20, distance_from_object)")
    masked_predictions_df = distance.predict_held_out(
        points_df.withColumn("distance_from_object", masked_distance)
    )
    assert_results_equal(
        masked_predictions_df.drop("distance_from_object"),
        predictions_df.drop("distance_from_object"),
    )


def test_every_held_out_interval_with_events_is_classified(spark, data_dir):
    sql = f"""{TABLE_CTES}
        SELECT label_id, count(*) AS event_count, activity
        FROM activity_labels JOIN valid_events USING (user_email)
        WHERE event_epoch >= start_epoch AND event_epoch < end_epoch AND start_epoch >= {OCTOBER_START_EPOCH}
        GROUP BY ALL"""
    predictions = models.activity_classifier(spark, data_dir).toArrow()
    assert_results_equal(
        predictions.drop_columns("predicted_activity"), run_sql(data_dir, sql)
    )
    assert predictions["predicted_activity"].null_count == 0


def test_classifier_is_accurate_without_target_leakage(spark, medium_dir):
    labels_df = read_table(spark, medium_dir, "activity_labels")
    masked_activity = expr(
        f"if(start_epoch < {OCTOBER_START_EPOCH}, activity, 'hidden')"
    )
    masked_labels_df = labels_df.withColumn("activity", masked_activity)
    features_df = activity.interval_features(
        masked_labels_df, read_valid_events(spark, medium_dir)
    )
    predictions_df = activity.classify_later_intervals(
        features_df, OCTOBER_START_EPOCH
    ).drop("activity")
    metrics = activity.accuracy(predictions_df.join(labels_df, "label_id")).first()
    assert metrics.labelled_intervals >= 100 and metrics.accuracy >= 0.75


def test_classifier_predicts_null_without_training_data(spark, small_dir):
    labels_df = read_table(spark, small_dir, "activity_labels")
    features_df = activity.interval_features(
        labels_df, read_valid_events(spark, small_dir)
    )
    predictions_df = activity.classify_later_intervals(features_df, from_epoch=0)
    assert collect_sorted_rows(
        predictions_df.select("predicted_activity").distinct()
    ) == [(None,)]


def test_injected_faults_are_detected_and_classified(spark):
    rng = random.Random(7)

    def simulate_healthy(g):
        return 60 + 30 * g + rng.gauss(0, 3)

    simulators = {f"healthy{n}": simulate_healthy for n in range(30)} | {
        "frozen": lambda g: 95,
        "noisy": lambda g: simulate_healthy(g) + rng.gauss(0, 20),
        "worn_high": lambda g: simulate_healthy(g) + 60,
        "worn_upside_down": lambda g: simulate_healthy(2.5 - g),
        "dropouts": lambda g: rng.choice([simulate_healthy(g), 0]),
    }
    sparse_counts = {f"sparse{n}": n for n in (0, 1, 3, 4, 19)}
    pair_counts = dict.fromkeys(simulators, 150) | sparse_counts
    simulators |= dict.fromkeys(sparse_counts, simulate_healthy) | {
        "sparse1": lambda g: 0
    }
    samples = [
        (name, BASE_EPOCH + t, rng.uniform(0.5, 2.0))
        for name, n in pair_counts.items()
        for t in range(n)
    ]
    reading_rows = [
        (epoch, name, int(simulators[name](g))) for name, epoch, g in samples
    ]
    features_df = faults.device_traits(
        events(spark, *((name, epoch, 0.0, 0.0, g) for name, epoch, g in samples)),
        customers(
            spark, *(record(name, serial=name) for name in [*simulators, "unworn"])
        ),
        readings(
            spark,
            *reading_rows,
            (BASE_EPOCH, "unworn", 50),
            (BASE_EPOCH, "unclaimed", 50),
        ),
    )
    scores = faults.score_devices(features_df).orderBy(desc("fault_score")).collect()
    assert [row.fault_rank for row in scores] == [1, 2, 3, 4, 5] + [None] * 37
    assert all(row.likely_fault == row.serial_number for row in scores[:5])
    assert {
        row.serial_number: row.pair_count for row in scores
    }.items() > sparse_counts.items()
    unscored = {
        row.serial_number: row.unscored_reason
        for row in scores
        if row.fault_score is None
    }
    assert unscored == {
        "sparse0": "no_readings",
        "unworn": "no_pairs",
        "unclaimed": "no_owner",
    }


def test_each_device_has_one_row_and_paired_devices_have_finite_scores(spark, data_dir):
    scores = models.sensor_fault_scores(spark, data_dir).collect()
    sql = "SELECT serial_number FROM customers UNION SELECT serial_number FROM step_trainer"
    expected_serials = run_sql(data_dir, sql)["serial_number"].drop_null().to_pylist()
    assert sorted(row.serial_number for row in scores) == sorted(expected_serials)
    assert all(0 <= row.fault_score < float("inf") for row in scores if row.pair_count)
