"""Detect faulty devices by scoring how far their signal deviates from the fleet's."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, hypot, lit, struct, when

from stridesieve.functions.rules import distance_in_range, magnitude
from stridesieve.models.distance import motion
from stridesieve.operators.alignment import (
    MATCH_KEY,
    get_device_events,
    readings_by_second,
)
from stridesieve.operators.projection import union_all
from stridesieve.operators.timeline import aggregate_as_of
from stridesieve.schemas import DISTANCE
from stridesieve.settings import DEFAULTS, Settings
from stridesieve.sources.scratch import materialize

# The interquartile range of a normal distribution, in standard deviations.
NORMAL_IQR = 1.349


@dataclass(frozen=True)
class DeviceMetric:
    """A per-device metric and the faults suggested by abnormally low or high values.

    ``value`` and its sampling ``error`` are SQL expressions over per-device aggregates.
    ``least_spread`` is a floor on the spread, so trivial differences in a very uniform fleet aren't
    flagged as outliers.
    """

    name: str
    value: str
    error: str
    least_spread: float
    if_low: str | None
    if_high: str | None


# The second term of each error is a small-sample correction: estimates from few pairs are unstable.
_NOISE_ERROR = "1 / sqrt(2 * freedom) + 0.5 / freedom"
_DROPOUT_ERROR = "0.2 / sqrt(pair_count) + 0.2 / pair_count"

DEVICE_METRICS = (
    DeviceMetric(
        "response", "slope", "slope_error", 2.0, "unresponsive", "oversensitive"
    ),
    DeviceMetric("log_noise", "ln(noise)", _NOISE_ERROR, 0.1, "frozen", "noisy"),
    DeviceMetric(
        "baseline",
        "mean_distance",
        "doubt / sqrt(plausible)",
        5.0,
        "worn_low",
        "worn_high",
    ),
    DeviceMetric(
        "dropout_share", "implausible_share", _DROPOUT_ERROR, 0.005, None, "dropouts"
    ),
)


def device_traits(
    events: DataFrame,
    customers: DataFrame,
    readings: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute each metric and its sampling error for every device in the customers or readings.

    A device with no valid event matched to a reading gets null metrics and an
    ``unscored_reason``: ``no_owner``, ``no_readings`` or ``no_pairs``.
    """
    valid_distance = when(distance_in_range(settings), col(DISTANCE))
    distances = readings_by_second(readings, settings).groupBy(*MATCH_KEY)
    distances = distances.agg(F.min(valid_distance).alias("distance"))
    pairs = get_device_events(events, customers, settings).join(distances, MATCH_KEY)
    pairs = pairs.withColumn("magnitude", magnitude()).withColumn("motion", motion())
    device_stats = pairs.groupBy("serial_number").agg(
        expr("count(*) AS pair_count"),
        expr("greatest(count(distance), 1e-9) AS plausible"),
        expr("avg(int(distance IS NULL)) AS implausible_share"),
        expr("avg(distance) AS mean_distance"),
        expr("nullif(regr_sxx(distance, motion), 0) AS motion_squares"),
        expr("regr_sxy(distance, motion) AS products"),
        expr("regr_syy(distance, motion) AS distance_squares"),
    )
    # Integer distances have a quantization variance of 1/12 even on a perfect device.
    residual_variance = "greatest(distance_squares - coalesce(slope * products, 0), 0) / freedom + 1 / 12"
    fitted = (
        device_stats.withColumn("slope", expr("products / motion_squares"))
        .withColumn("freedom", expr("if(plausible > 2, plausible - 2, NULL)"))
        .withColumn("noise", expr(f"sqrt({residual_variance})"))
        # As with Student's t, inflate the noise because small samples can underestimate it.
        .withColumn("doubt", expr("noise * (1 + 4 / freedom + 16 / pow(freedom, 2))"))
        .withColumn("slope_error", expr("doubt / sqrt(motion_squares)"))
    )
    return (
        _list_devices(customers, readings)
        .join(fitted, "serial_number", "left")
        .selectExpr(
            "serial_number",
            "coalesce(pair_count, 0) AS pair_count",
            """CASE WHEN NOT is_owned THEN 'no_owner' WHEN NOT is_heard THEN 'no_readings'
                WHEN pair_count IS NULL THEN 'no_pairs' END AS unscored_reason""",
            *(f"{metric.value} AS {metric.name}" for metric in DEVICE_METRICS),
            *(f"{metric.error} AS {metric.name}_error" for metric in DEVICE_METRICS),
        )
    )


def _list_devices(customers: DataFrame, readings: DataFrame) -> DataFrame:
    owned_devices = customers.selectExpr("serial_number", "true AS is_record")
    all_devices = owned_devices.union(
        readings.selectExpr("serial_number", "false")
    ).dropna()
    return all_devices.groupBy("serial_number").agg(
        expr("bool_or(is_record) AS is_owned"),
        expr("bool_or(NOT is_record) AS is_heard"),
    )


def score_devices(metrics: DataFrame, fault_threshold: float = 3.5) -> DataFrame:
    """Compute each device's ``fault_score``, plus ``likely_fault`` and ``fault_rank`` for outliers.

    The normal range is estimated from fleet quartiles, which are robust to faulty devices. The score
    is a device's largest robust z-score across metrics. Its scale includes the device's sampling
    error, so sparse data alone doesn't raise the score. An outlier whose distance falls
    significantly as the phone accelerates is reported as ``worn_upside_down``. Rank 1 is the worst.
    A device with no matched pairs has a null score.
    """
    metrics = materialize(metrics, "device-traits")
    names = [metric.name for metric in DEVICE_METRICS]
    fault_scores = []
    for metric, quartiles in zip(
        DEVICE_METRICS, metrics.approxQuantile(names, [0.25, 0.5, 0.75], 1e-4)
    ):
        q1, median, q3 = quartiles or (0.0, 0.0, 0.0)
        spread = max((q3 - q1) / NORMAL_IQR, metric.least_spread)
        z_score = (col(metric.name) - median) / hypot(f"{metric.name}_error", spread)
        for fault, score in ((metric.if_low, -z_score), (metric.if_high, z_score)):
            if fault:
                fault_scores.append(
                    struct(score.alias("score"), lit(fault).alias("fault"))
                )

    scored = metrics.withColumn("worst", greatest(*fault_scores)).selectExpr(
        "serial_number",
        "pair_count",
        "unscored_reason",
        *names,
        "if(pair_count > 0, greatest(worst.score, 0), NULL) AS fault_score",
        f"coalesce(worst.score >= {fault_threshold}, false) AS is_suspect",
        "if(response < -3 * response_error, 'worn_upside_down', worst.fault) AS fault",
        "-bigint(fault_score * 1e5) AS position",
    )
    # Rank with a running count of higher-scoring outliers to avoid a single-partition sort.
    outliers = scored.filter("is_suspect")
    rank_increments = outliers.selectExpr(
        "is_suspect", "position + 1 AS position", "1 AS worse"
    )
    ranked = aggregate_as_of(outliers, rank_increments, "is_suspect", "position", F.sum)
    return union_all(ranked, scored.filter("NOT is_suspect")).selectExpr(
        "serial_number",
        "if(is_suspect, coalesce(worse, 0) + 1, NULL) AS fault_rank",
        "fault_score",
        "if(is_suspect, fault, NULL) AS likely_fault",
        "pair_count",
        "unscored_reason",
        *names,
    )
