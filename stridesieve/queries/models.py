"""Models of movement, distance, activity and device faults."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stridesieve.analytics.motion import aggregate_motion_by_minute
from stridesieve.console import show
from stridesieve.functions.times import date_to_epoch
from stridesieve.models import activity, clusters, distance, faults
from stridesieve.operators.alignment import build_curated_points
from stridesieve.queries.inputs import read_valid_events, read_sensor_tables
from stridesieve.schemas import DISTANCE
from stridesieve.sources.tables import read_table


def motion_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster per-user minutes that have enough events into four motion levels."""
    return clusters.cluster_minutes(
        aggregate_motion_by_minute(read_valid_events(spark, data_dir))
    )


def distance_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one linear model predicting a device's deviation from baseline from phone motion."""
    return distance.fit_swing(
        build_curated_points(*read_sensor_tables(spark, data_dir))
    )


def distance_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out every fifth second, predict its distance from phone motion and report the error."""
    predictions = distance.predict_held_out(
        build_curated_points(*read_sensor_tables(spark, data_dir))
    )
    show(
        "Mean absolute error on held-out points",
        distance.evaluate_predictions(predictions),
    )
    return predictions.selectExpr(
        "email",
        "serial_number",
        "timestamp_seconds(event_epoch) AS event_ts",
        DISTANCE,
        "predicted_distance",
    )


def activity_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on activity labels before October 2025, classify later ones and report accuracy."""
    labels = read_table(spark, data_dir, "activity_labels")
    features = activity.interval_features(labels, read_valid_events(spark, data_dir))
    predictions = activity.classify_later_intervals(
        features, date_to_epoch(date(2025, 10, 1))
    )
    show("Accuracy on later intervals", activity.accuracy(predictions))
    return predictions


def sensor_fault_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every device against the fleet and rank those likely faulty or worn incorrectly."""
    return faults.score_devices(
        faults.device_traits(*read_sensor_tables(spark, data_dir))
    )
