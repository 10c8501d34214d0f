"""Exact medians for low-cardinality columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when


def with_median(
    histogram: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add each key's median to a histogram of ``value_col`` and ``count``.

    The median of an even number of values is the mean of the middle two. All rows for a key are
    processed in one task, but a histogram has only one row per distinct value.
    """
    key_window = Window.partitionBy(*keys)
    midpoint_offset = 2 * F.sum("count").over(key_window.orderBy(value_col)) - F.sum(
        "count"
    ).over(key_window)
    lower = F.min(when(col("_surplus") >= 0, col(value_col))).over(key_window)
    upper = F.min(when(col("_surplus") > 0, col(value_col))).over(key_window)
    median = (lower.cast("double") + upper) / 2
    return (
        histogram.withColumn("_surplus", midpoint_offset)
        .withColumn(output_col, median)
        .drop("_surplus")
    )
