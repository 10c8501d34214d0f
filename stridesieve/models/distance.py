"""Linear models of step trainer distance, fitted from per-device Spark aggregates."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    pmod,
    regr_sxx,
    regr_sxy,
)

from stridesieve.operators.skew import lookup_join
from stridesieve.schemas import AXES, DISTANCE
from stridesieve.settings import DEFAULTS, Settings
from stridesieve.sources.scratch import materialize

FEATURES = (*AXES, "magnitude")

# Features are treated as collinear if the smallest covariance eigenvalue is at most this fraction
# of their summed mean squares.
COLLINEARITY_THRESHOLD = 1e-13

# Magnitudes above this come from impacts on the phone and don't reflect foot movement.
IMPACT_THRESHOLD_G = 2.5

# Prior weight of the fleet slope, as an equivalent per-device sum of squared motion in g².
FLEET_SLOPE_WEIGHT = 0.5


def fit_swing(points: DataFrame) -> DataFrame:
    """Regress swing on the axes and magnitude, returning one row of coefficients and ``rmse``.

    Swing is a point's distance minus its device's mean. It sums to zero per device, so its
    covariances can be derived from per-device moments without joining the means back to the points.
    If the least-squares solution isn't unique, every column except ``point_count`` is null.
    """
    feature_pairs = list(combinations_with_replacement(FEATURES, 2))
    moments = {
        **{name: f"avg({name})" for name in FEATURES},
        **{f"{a}_{b}": f"avg({a} * {b})" for a, b in feature_pairs},
        **{f"{name}_swing": f"covar_pop({name}, {DISTANCE})" for name in FEATURES},
        "swing_swing": f"var_pop({DISTANCE})",
    }
    device_stats = points.groupBy("serial_number").agg(
        count("*").alias("n"), *(expr(sql).alias(name) for name, sql in moments.items())
    )
    fleet_stats = device_stats.selectExpr(
        "coalesce(sum(n), 0) AS n",
        *(f"sum(n * {name}) / sum(n) AS {name}" for name in moments),
    ).first()

    names = ["intercept", *(f"coef_{name}" for name in FEATURES), "rmse"]
    values = _solve_least_squares(fleet_stats.asDict()) or [None] * len(names)
    return points.sparkSession.range(1).select(
        lit(fleet_stats["n"]).cast("bigint").alias("point_count"),
        *(lit(value).cast("double").alias(name) for name, value in zip(names, values)),
    )


def _solve_least_squares(moments: dict[str, float]) -> list[float] | None:
    if moments["n"] <= len(FEATURES):
        return None
    means = np.array([moments[name] for name in FEATURES])
    second_moments = np.array(
        [
            [moments.get(f"{a}_{b}", moments.get(f"{b}_{a}")) for b in FEATURES]
            for a in FEATURES
        ]
    )
    covariance = second_moments - np.outer(means, means)
    if np.linalg.eigvalsh(covariance)[0] <= COLLINEARITY_THRESHOLD * np.trace(
        second_moments
    ):
        return None
    target_covariance = np.array([moments[f"{name}_swing"] for name in FEATURES])
    slopes = np.linalg.solve(covariance, target_covariance)
    mse = max(moments["swing_swing"] - slopes @ target_covariance, 0.0)
    return [float(value) for value in (-slopes @ means, *slopes, np.sqrt(mse))]


def motion() -> Column:
    """Return the magnitude, clipped at the impact threshold."""
    return least("magnitude", lit(IMPACT_THRESHOLD_G))


@dataclass(frozen=True)
class DistanceModel:
    """A per-device linear regression of distance on motion.

    Wearers differ in baseline and in how strongly they lift their feet, so each device gets its own
    mean and slope. The slope is shrunk toward the fleet slope when a device has little motion data,
    and unseen devices fall back to the fleet-wide fit.
    """

    devices: DataFrame
    fleet_motion: float
    fleet_distance: float
    fleet_slope: float
    settings: Settings

    @classmethod
    def fit(cls, points: DataFrame, settings: Settings = DEFAULTS) -> DistanceModel:
        """Fit all per-device regressions in a single aggregation."""
        device_stats = points.groupBy("serial_number").agg(
            count("*").alias("n"),
            avg(motion()).alias("mean_motion"),
            avg(DISTANCE).alias("mean_distance"),
            regr_sxx(DISTANCE, motion()).alias("motion_squares"),
            regr_sxy(DISTANCE, motion()).alias("products"),
        )
        device_stats = materialize(device_stats, "distance-model")
        midpoint = (settings.distance_min + settings.distance_max) / 2
        fleet_stats = device_stats.selectExpr(
            "coalesce(sum(n * mean_motion) / sum(n), 1)",
            f"coalesce(sum(n * mean_distance) / sum(n), {midpoint}D)",
            f"coalesce(sum(products) / (sum(motion_squares) + {FLEET_SLOPE_WEIGHT}D), 0)",
        ).first()
        return cls(device_stats.drop("n"), *fleet_stats, settings)

    def predict(self, points: DataFrame) -> DataFrame:
        """Add ``predicted_distance``, and the device's ``mean_distance`` as a baseline."""
        fleet_defaults = {
            "mean_motion": self.fleet_motion,
            "mean_distance": self.fleet_distance,
            "motion_squares": 0.0,
            "products": 0.0,
        }
        joined = lookup_join(
            points, self.devices, on=["serial_number"], how="left"
        ).fillna(fleet_defaults)
        slope = (col("products") + FLEET_SLOPE_WEIGHT * self.fleet_slope) / (
            col("motion_squares") + FLEET_SLOPE_WEIGHT
        )
        prediction = col("mean_distance") + slope * (motion() - col("mean_motion"))
        clipped = least(
            greatest(prediction, lit(self.settings.distance_min)),
            lit(self.settings.distance_max),
        )
        return joined.select(
            *points.columns, clipped.alias("predicted_distance"), "mean_distance"
        )


def predict_held_out(
    points: DataFrame, holdout_period: int = 5, settings: Settings = DEFAULTS
) -> DataFrame:
    """Hold out one second in every ``holdout_period``, train on the rest and predict the holdout."""
    points = materialize(points.drop(*AXES), "points")
    is_held_out = pmod("event_epoch", holdout_period) == 0
    return DistanceModel.fit(points.filter(~is_held_out), settings).predict(
        points.filter(is_held_out)
    )


def evaluate_predictions(predictions: DataFrame) -> DataFrame:
    """Return one row with the mean absolute error of the model and of the device-mean baseline."""
    return predictions.selectExpr(
        "count(*) AS held_out_points",
        f"avg(abs(predicted_distance - {DISTANCE})) AS model_error",
        f"avg(abs(mean_distance - {DISTANCE})) AS yardstick_error",
    )
