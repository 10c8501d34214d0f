"""Per-user outlier thresholds computed by sigma clipping."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    avg,
    col,
    collect_list,
    count,
    element_at,
    lit,
    size,
    sort_array,
    sqrt,
    stddev_pop,
    struct,
    when,
)

from stridesieve.functions.binding import let
from stridesieve.functions.rules import magnitude
from stridesieve.operators.consent import USER_KEY
from stridesieve.operators.projection import with_column_no_pushdown, union_all
from stridesieve.operators.skew import lookup_join
from stridesieve.sources.scratch import materialize

CLIP_SIGMAS = 3
CLIP_TOLERANCE = 1e-9


def compute_sigma_clipped_limits(
    valid_df: DataFrame, max_passes: int = 10, max_gathered: int = 50_000
) -> DataFrame:
    """Compute each user's mean magnitude and upper limit after iterative sigma clipping.

    Each pass permanently drops events more than three standard deviations from the mean of the
    remaining events. Users with at most ``max_gathered`` events (nearly all) have their values
    collected into an array and run every pass in one expression. Skewed users with more events are
    never collected: each of their passes is a distributed aggregation.
    """
    magnitudes_df = materialize(
        valid_df.select(*USER_KEY, magnitude().alias("magnitude")), "magnitudes"
    )
    skewed_users_df = _aggregate_moments(magnitudes_df.groupBy(*USER_KEY)).filter(
        col("kept_count") > max_gathered
    )
    skewed_users_df = materialize(
        skewed_users_df.withColumn("event_count", col("kept_count")), "busy-users"
    )
    if skewed_users_df.isEmpty():
        result_dfs = [_clip_in_arrays(magnitudes_df, max_passes)]
    else:
        flagged_df = lookup_join(
            magnitudes_df,
            skewed_users_df.select(*USER_KEY, "event_count"),
            on=USER_KEY,
            how="left",
        )
        skewed_events_df = flagged_df.filter("event_count IS NOT NULL").drop(
            "event_count"
        )
        result_dfs = [
            _clip_in_arrays(flagged_df.filter("event_count IS NULL"), max_passes),
            *_clip_by_aggregation(
                materialize(skewed_events_df, "magnitudes"), skewed_users_df, max_passes
            ),
        ]
    return union_all(*result_dfs).selectExpr(
        *USER_KEY,
        "event_count",
        "kept_count",
        "mean AS mean_magnitude",
        f"mean + {CLIP_SIGMAS} * deviation AS upper_limit",
    )


def _within_clip_bounds(value: Column, mean: Column, stddev: Column) -> Column:
    return F.abs(value - mean) <= CLIP_SIGMAS * stddev + CLIP_TOLERANCE


def _aggregate_moments(grouped: GroupedData) -> DataFrame:
    return grouped.agg(
        count("*").alias("kept_count"),
        avg("magnitude").alias("mean"),
        stddev_pop("magnitude").alias("deviation"),
        F.min("magnitude").alias("lowest"),
        F.max("magnitude").alias("highest"),
    )


def _clip_in_arrays(magnitudes_df: DataFrame, max_passes: int) -> DataFrame:
    def compute_moments(values: Column) -> Column:
        def finalize_moments(total: Column) -> Column:
            mean = total / size(values)
            sum_squares = aggregate(
                values, lit(0.0), lambda acc, v: acc + (v - mean) * (v - mean)
            )
            return struct(
                mean.alias("mean"), sqrt(sum_squares / size(values)).alias("deviation")
            )

        return aggregate(values, lit(0.0), lambda acc, v: acc + v, finalize_moments)

    def build_state(values: Column) -> Column:
        return struct(values.alias("kept"), compute_moments(values).alias("moments"))

    def clip(state: Column, _: Column) -> Column:
        def is_inlier(value: Column) -> Column:
            return _within_clip_bounds(
                value, state["moments"]["mean"], state["moments"]["deviation"]
            )

        values = state["kept"]
        has_converged = is_inlier(element_at(values, 1)) & is_inlier(
            element_at(values, -1)
        )
        return when(has_converged, state).otherwise(
            let(F.filter(values, is_inlier), build_state)
        )

    collected_df = magnitudes_df.groupBy(*USER_KEY).agg(
        sort_array(collect_list("magnitude")).alias("all")
    )
    final_state = aggregate(
        array_repeat(lit(0), max_passes), build_state(col("all")), clip
    )
    return with_column_no_pushdown(collected_df, "final", final_state).selectExpr(
        *USER_KEY,
        "bigint(size(all)) AS event_count",
        "bigint(size(final.kept)) AS kept_count",
        "final.moments.*",
    )


def _clip_by_aggregation(
    magnitudes_df: DataFrame, user_stats_df: DataFrame, max_passes: int
) -> list[DataFrame]:
    # A user's remaining values always form an interval, so only its min and max need tracking.
    mean, stddev = col("mean"), col("deviation")
    value = col("magnitude")
    min_value = col("lowest")
    max_value = col("highest")
    has_converged = _within_clip_bounds(min_value, mean, stddev) & _within_clip_bounds(
        max_value, mean, stddev
    )
    converged_dfs = []
    for _ in range(max_passes):
        unconverged_df = user_stats_df.filter(~has_converged)
        if unconverged_df.isEmpty():
            break
        converged_dfs.append(user_stats_df.filter(has_converged))
        remaining_df = lookup_join(magnitudes_df, unconverged_df, on=USER_KEY)
        remaining_df = remaining_df.filter(value.between(min_value, max_value))
        remaining_df = remaining_df.filter(_within_clip_bounds(value, mean, stddev))
        user_stats_df = materialize(
            _aggregate_moments(remaining_df.groupBy(*USER_KEY, "event_count")),
            "busy-users",
        )
    return [*converged_dfs, user_stats_df]
