"""Data quality reports for phone events: validation failures and anomalies the checks miss."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    explode,
    greatest,
    inline,
    lag,
    lead,
    lit,
    percentile_approx,
    struct,
    timestamp_seconds,
)

from stridesieve.functions.rules import (
    VALIDATION_STATUSES,
    any_null,
    axes_in_range,
    axis_rejection_reason,
)
from stridesieve.functions.times import instant, utc_day
from stridesieve.operators.consent import (
    count_pairings,
    add_consent_verdict,
    join_customer_records,
)
from stridesieve.operators.projection import unpivot_metrics
from stridesieve.operators.skew import DeferredDedup
from stridesieve.operators.timeline import block_start
from stridesieve.operators.validation import classify_events, count_event_copies
from stridesieve.schemas import AXES
from stridesieve.settings import DEFAULTS, Settings

# Number of groups used to merge the per-task quantile sketches in parallel.
SKETCH_GROUPS = 256


def count_failures_per_check(
    events: DataFrame, customers: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count failures for each check independently in one pass. A row may fail several checks."""
    settings.require_event_keys()
    flags = {
        "copies": lit(True),
        "null_axis": any_null(AXES),
        "out_of_range": axes_in_range(settings).eqNullSafe(False),
    }
    flagged = events.select(
        *settings.key_columns,
        *(flag.cast("long").alias(name) for name, flag in flags.items()),
    )
    per_key = DeferredDedup(flagged, settings.key_columns, counts=list(flags))
    joined = join_customer_records(per_key, customers, settings)
    counts = joined.withColumn("pairings", F.expr("pairings * copies")).agg(
        F.expr("sum(null_axis) FILTER (WHERE is_event) AS null_axis_rows"),
        F.expr("sum(out_of_range) FILTER (WHERE is_event) AS out_of_range_rows"),
        F.expr("sum(copies - 1) FILTER (WHERE is_event) AS duplicate_rows"),
        count_pairings("no_consent"),
        count_pairings("pre_consent"),
    )
    return unpivot_metrics(counts)


def count_verdicts_by_user(
    events: DataFrame, customers: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count each user's events by validation status. Events with a null email form one group."""
    if "user_email" in settings.key_columns:
        classified = add_consent_verdict(
            count_event_copies(events, settings), customers, settings
        )
    else:
        # Duplicates can span users with this key, so collapsing them would lose per-user counts.
        classified = classify_events(events, customers, settings).withColumn(
            "copies", lit(1)
        )
    duplicate_count = "if(verdict IN ('null_axis', 'out_of_range'), 0, copies - 1)"
    classified = classified.withColumn("surplus", F.expr(duplicate_count))
    count_exprs = {
        status: f"if(verdict = '{status}', copies - surplus, 0)"
        for status in VALIDATION_STATUSES
    }
    count_exprs["duplicate"] += " + surplus"
    return classified.groupBy("user_email").agg(
        F.sum("copies").alias("total_rows"),
        *(
            F.expr(f"sum({expr}) AS {status}_rows")
            for status, expr in count_exprs.items()
        ),
    )


def compute_daily_alerts(
    events: DataFrame,
    settings: Settings = DEFAULTS,
    lookback_days: int = 28,
    factor: int = 3,
) -> DataFrame:
    """Compare the rate of events with invalid axes on each UTC arrival day to a trailing baseline.

    ``alert`` is true if the daily rate exceeds ``factor`` times the baseline. Rates are compared
    by cross-multiplying to avoid rounding errors.
    """
    daily_counts = events.groupBy(utc_day(instant("received_epoch")).alias("day")).agg(
        count("*").alias("total"), count(axis_rejection_reason(settings)).alias("bad")
    )
    exploded = daily_counts.selectExpr(
        "*", f"explode(sequence(0, {lookback_days})) AS age"
    )
    totals = exploded.groupBy(date_add("day", "age").alias("arrival_day")).agg(
        F.expr("sum(total) FILTER (WHERE age = 0) AS total_rows"),
        F.expr("sum(bad) FILTER (WHERE age = 0) AS bad_rows"),
        F.expr("sum(total) FILTER (WHERE age > 0) AS usual_total"),
        F.expr("sum(bad) FILTER (WHERE age > 0) AS usual_bad"),
    )
    decimal_type = "decimal(18, 0)"
    exceeds_threshold = col("bad_rows").cast(decimal_type) * col("usual_total").cast(
        decimal_type
    ) > (
        (col("usual_bad") * factor).cast(decimal_type)
        * col("total_rows").cast(decimal_type)
    )
    return totals.filter("total_rows IS NOT NULL").select(
        "arrival_day",
        "total_rows",
        "bad_rows",
        F.expr("bad_rows / total_rows AS bad_share"),
        F.expr("usual_bad / usual_total AS usual_share"),
        coalesce(exceeds_threshold, lit(False)).alias("alert"),
    )


def find_conflicting_duplicates(
    events: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find in-range duplicates with differing axes, where the dedup tie-break affects the output."""
    keys = ["user_email", "event_epoch"]
    variants = (
        events.filter(axes_in_range(settings) & ~any_null(keys))
        .groupBy(*keys, *AXES)
        .count()
    )
    conflicts = variants.groupBy(*keys).agg(
        F.sum("count").alias("copies"),
        count("*").alias("variants"),
        greatest(*(F.max(axis) - F.min(axis) for axis in AXES)).alias("max_spread"),
    )
    return conflicts.filter("variants > 1").select(
        "user_email",
        instant("event_epoch").alias("event_ts"),
        "copies",
        "variants",
        "max_spread",
    )


def sweep_axis_limits(
    events: DataFrame, limits: Sequence[int] = (2, 3, 4, 5, 8, 16)
) -> DataFrame:
    """Count the events and users each symmetric axis limit (in g) would affect, in one pass."""
    peaks = events.filter(~any_null(AXES)).withColumn(
        "peak", greatest(*map(F.abs, AXES))
    )
    user_counts = peaks.groupBy("user_email").agg(
        count("*").alias("total"),
        *(
            F.expr(f"count_if(peak > {limit}) AS over_{i}")
            for i, limit in enumerate(limits)
        ),
    )
    metric_exprs = [
        f"""struct({limit} AS limit_g,
                   coalesce(sum(over_{i}), 0) AS out_of_range_rows,
                   coalesce(sum(total - over_{i}), 0) AS kept_rows,
                   count(user_email) FILTER (WHERE over_{i} > 0) AS affected_users)"""
        for i, limit in enumerate(limits)
    ]
    return user_counts.agg(array(*map(F.expr, metric_exprs)).alias("outcomes")).select(
        inline("outcomes")
    )


def estimate_axis_quantiles(
    events: DataFrame,
    per_milles: Sequence[int] = (1, 10, 250, 500, 750, 990, 999),
    accuracy: int = 4_000,
) -> DataFrame:
    """Estimate quantiles of each axis's finite values, within ``1 / accuracy`` relative rank error.

    Per-task sketches are merged in groups. Each group emits ``accuracy`` evenly spaced quantiles
    weighted by its size, so the final stage is bounded regardless of the number of scan tasks.
    Sketching and resampling each use half of the error budget.
    """
    finite_values = events.selectExpr(
        f"spark_partition_id() % {SKETCH_GROUPS} AS sketch_group",
        *(f"if(abs({axis}) < double('inf'), {axis}, NULL) AS {axis}" for axis in AXES),
    )
    midpoints = ", ".join(f"{(i + 0.5) / accuracy}D" for i in range(accuracy))
    probabilities = F.expr(f"array({midpoints})")
    summaries = [
        struct(
            lit(axis).alias("axis"),
            count(axis).alias("weight"),
            percentile_approx(axis, probabilities, 2 * accuracy).alias("marks"),
        )
        for axis in AXES
    ]
    axis_window = Window.partitionBy("axis")
    return (
        finite_values.groupBy("sketch_group")
        .agg(array(*summaries).alias("summaries"))
        .select(inline("summaries"))
        .select("axis", "weight", explode("marks").alias("value"))
        .withColumn("reached", F.sum("weight").over(axis_window.orderBy("value")))
        .withColumn("total", F.sum("weight").over(axis_window))
        .withColumn("per_mille", explode(lit(list(per_milles))))
        .filter(col("reached") / col("total") >= col("per_mille") / 1000)
        .groupBy(
            "axis", "per_mille", F.expr(f"total DIV {accuracy}").alias("value_count")
        )
        .agg(F.min("value").alias("quantile_value"))
    )


def find_heavy_senders(events: DataFrame, min_per_mille: int = 5) -> DataFrame:
    """Find users who send at least ``min_per_mille`` per thousand events with a non-null email.

    Map-side aggregation costs no more than a sketch would, so ``approx_rows`` is exact.
    """
    events_with_email = events.filter("user_email IS NOT NULL")
    counts = events_with_email.groupBy("user_email").agg(
        count("*").alias("approx_rows")
    )
    with_total = counts.withColumn(
        "total_rows", counts.select(F.sum("approx_rows")).scalar()
    )
    return with_total.filter(f"approx_rows * 1000 >= total_rows * {min_per_mille}")


def find_stuck_sensor_runs(valid_events: DataFrame, min_events: int = 5) -> DataFrame:
    """Find runs of consecutive valid events with identical axis values for each user.

    Runs are first detected within time blocks. Only a block's first and last runs can cross a
    block boundary, so only those are compared across the user's full timeline.
    """
    block_window = Window.partitionBy("block", "user_email").orderBy("event_epoch")
    axes = struct(*AXES)
    previous_axes = lag(axes).over(block_window)
    flagged = valid_events.withColumn("block", block_start("event_epoch")).withColumns(
        {
            "changes": ~axes.eqNullSafe(previous_axes),
            "at_border": previous_axes.isNull()
            | lead("event_epoch").over(block_window).isNull(),
        }
    )
    block_runs = (
        flagged.withColumn("run", count_if("changes").over(block_window))
        .groupBy("block", "user_email", "run", *AXES)
        .agg(
            F.min("event_epoch").alias("first_epoch"),
            F.max("event_epoch").alias("last_epoch"),
            count("*").alias("event_count"),
            bool_or("at_border").alias("at_border"),
        )
        .filter(f"at_border OR event_count >= {min_events}")
        .withColumn("lane", F.expr("if(at_border, NULL, first_epoch)"))
    )
    merge_window = Window.partitionBy("user_email", "lane").orderBy("first_epoch")
    is_continuation = (axes == lag(axes).over(merge_window)) & (col("run") == 1)
    runs = (
        block_runs.withColumn("changes", ~is_continuation.eqNullSafe(True))
        .withColumn("run", count_if("changes").over(merge_window))
        .groupBy("user_email", "lane", "run", *AXES)
        .agg(
            timestamp_seconds(F.min("first_epoch")).alias("start_ts"),
            timestamp_seconds(F.max("last_epoch")).alias("end_ts"),
            F.sum("event_count").alias("event_count"),
        )
    )
    long_runs = runs.filter(col("event_count") >= min_events)
    return long_runs.select("user_email", "start_ts", "end_ts", "event_count", *AXES)
