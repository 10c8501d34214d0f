"""Time series operations per user or device, partitioned into fixed-size time blocks.

A window partitioned only by user would sort a high-volume account's entire history in one task, so
these windows are partitioned by key and block. Cross-block dependencies are handled by replicating
the few rows near a block boundary, or by using one summary row per block.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    explode,
    expr,
    isnull,
    last,
    lit,
    make_interval,
    sequence,
    session_window,
    struct,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
)

from stridesieve.functions.times import HOUR, MICROS, floor_to
from stridesieve.operators.projection import union_all

BLOCK_SECONDS = HOUR


def block_start(epoch: Column | str) -> Column:
    """Round epoch seconds down to the start of their time block."""
    return floor_to(epoch, BLOCK_SECONDS)


def with_rolling_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    epoch_col: str,
    lookback_seconds: tuple[int, int],
    **aggregates: Column,
) -> DataFrame:
    """Add rolling aggregates per key.

    The window runs from ``lookback_seconds[0]`` to ``lookback_seconds[1]`` before each row.
    """
    max_lookback, min_lookback = lookback_seconds
    source_block = block_start(epoch_col)
    target_blocks = sequence(
        source_block, block_start(col(epoch_col) + max_lookback), lit(BLOCK_SECONDS)
    )
    rolling_window = (
        Window.partitionBy("_block", *keys)
        .orderBy(epoch_col)
        .rangeBetween(-max_lookback, -min_lookback)
    )
    return (
        df.withColumn("_block", explode(target_blocks))
        .withColumns(
            {
                name: aggregate.over(rolling_window)
                for name, aggregate in aggregates.items()
            }
        )
        .filter(col("_block") == source_block)
        .drop("_block")
    )


def join_nearest_neighbours(
    left: DataFrame,
    right: DataFrame,
    key: str,
    time_col: str,
    value_col: str,
    tolerance_seconds: int,
) -> DataFrame:
    """Join each left row to the nearest preceding and following right rows with the same key.

    Adds ``before`` and ``after`` structs holding the match's ``time``, ``value`` and ``gap`` in
    microseconds, or null if there is no match within the tolerance. An exact timestamp match counts
    as ``before``. ``right`` must be unique by key and time. The inputs are unioned and sorted rather
    than range joined, so the cost per left row doesn't grow with the density of ``right``.
    """
    epoch = unix_seconds(time_col)
    target_blocks = sequence(
        block_start(epoch - tolerance_seconds),
        block_start(epoch + tolerance_seconds),
        lit(BLOCK_SECONDS),
    )
    timeline = union_all(
        left.withColumn("_block", block_start(epoch)),
        right.select(
            key,
            time_col,
            struct(col(time_col).alias("time"), col(value_col).alias("value")).alias(
                "_mark"
            ),
            explode(target_blocks).alias("_block"),
        ),
    ).withColumn("_is_probe", isnull("_mark"))

    block_window = Window.partitionBy("_block", key).orderBy(time_col, "_is_probe")
    cumulative_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    neighbours = {
        "before": last("_mark", ignorenulls=True).over(cumulative_window),
        "after": expr("lead(_mark) IGNORE NULLS").over(block_window),
    }

    def apply_tolerance(side: str) -> Column:
        gap = F.abs(unix_micros(f"{side}.time") - unix_micros(time_col))
        return when(
            gap <= tolerance_seconds * MICROS, col(side).withField("gap", gap)
        ).alias(side)

    with_neighbours = timeline.withColumns(neighbours).filter("_is_probe")
    return with_neighbours.select(*left.columns, *map(apply_tolerance, neighbours))


def aggregate_as_of(
    left: DataFrame,
    right: DataFrame,
    key: str,
    epoch_col: str,
    agg_func: Callable[[str], Column],
) -> DataFrame:
    """For each left row, aggregate all right rows with the same key at or before its time.

    ``agg_func`` (``F.sum``, ``F.min`` or ``F.max``) is applied to every other column of ``right``;
    the result is null if there are no such rows. ``F.max`` over a struct that starts with the time
    gives an as-of join, and ``F.sum`` gives a running total. The inputs are unioned rather than
    joined, so a key's cost is the sum of its row counts, not their product. Left rows with the same
    key and block are sorted in one task, so they should be distinct.
    """
    value_cols = [name for name in right.columns if name not in (key, epoch_col)]
    aggregates = [agg_func(name).alias(name) for name in value_cols]
    block = block_start(epoch_col).alias("_block")
    right = right.groupBy(epoch_col, key).agg(*aggregates).select("*", block)

    preceding_window = Window.partitionBy(key).orderBy("_block")
    preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
    prior_aggregates = (
        union_all(right.drop(epoch_col), left.select(key, block).distinct())
        .groupBy(key, "_block")
        .agg(*aggregates)
        .withColumns(
            {name: agg_func(name).over(preceding_window) for name in value_cols}
        )
        .withColumn(epoch_col, col("_block"))
    )

    cumulative_window = Window.partitionBy("_block", key).orderBy(
        epoch_col, asc_nulls_first("_is_probe")
    )
    cumulative_window = cumulative_window.rowsBetween(Window.unboundedPreceding, 0)
    return (
        union_all(
            left.select("*", block, lit(True).alias("_is_probe")),
            right,
            prior_aggregates,
        )
        .withColumns(
            {name: agg_func(name).over(cumulative_window) for name in value_cols}
        )
        .filter("_is_probe")
        .select(*left.columns, *value_cols)
    )


def merge_spans(
    spans: DataFrame,
    keys: Sequence[Column | str],
    gap_seconds: int,
    *aggregates: Column,
) -> DataFrame:
    """Merge intervals (``first_epoch`` to ``last_epoch``) that are less than ``gap_seconds`` apart.

    All intervals with the same ``keys`` are processed in one task, so the keys must bound group size.
    """
    # Spark also merges adjacent session windows, so end each one half a second short of the gap.
    duration = make_interval(
        secs=expr(f"last_epoch - first_epoch + {gap_seconds} - 0.5")
    )
    bounds = F.min("first_epoch").alias("first_epoch"), F.max("last_epoch").alias(
        "last_epoch"
    )
    session = session_window(timestamp_seconds("first_epoch"), duration)
    return (
        spans.groupBy(*keys, session).agg(*bounds, *aggregates).drop("session_window")
    )


def sessionize(
    df: DataFrame, key: str, epoch_col: str, gap_seconds: int, *aggregates: Column
) -> DataFrame:
    """Group each key's rows into sessions, splitting at gaps of ``gap_seconds`` or more.

    Returns one row per session, with ``first_epoch`` and ``last_epoch``. Sessions are first built
    within each block. Only those near a block boundary, at most two per block, are then merged
    across blocks. The aggregates run in both steps, so each must be aliased to its input column name.
    """
    spans = df.withColumns(
        {"first_epoch": col(epoch_col), "last_epoch": col(epoch_col)}
    )
    block_sessions = merge_spans(
        spans, [block_start(epoch_col).alias("_block"), key], gap_seconds, *aggregates
    )
    is_interior = expr(
        f"first_epoch >= _block + {gap_seconds} "
        f"AND last_epoch < _block + {BLOCK_SECONDS - gap_seconds}"
    )
    merge_group = when(is_interior, col("_block")).alias("_lane")
    return merge_spans(
        block_sessions, [key, merge_group], gap_seconds, *aggregates
    ).drop("_lane")
