"""Helpers for reshaping DataFrames."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, explode, lit, struct

_CHUNK_SIZE = 65_536


def with_column_no_pushdown(df: DataFrame, name: str, expression: Column) -> DataFrame:
    """Add an expensive column, blocking predicate pushdown so that filters don't recompute it.

    Spark pushes a filter through ``withColumn`` by inlining the expression, but it can't push one
    through a generator.
    """
    return df.select("*", explode(array(expression)).alias(name))


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def min_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    *aggregates: Column,
) -> DataFrame:
    """Return each key with the ``order_by`` columns of its lowest-sorting row and any aggregates.

    Null keys are grouped together, and nulls sort first. Map-side aggregation collapses duplicates
    before the shuffle, however many a key has.
    """
    aggregated = df.groupBy(*keys).agg(
        F.min(struct(*order_by)).alias("_least"), *aggregates
    )
    return aggregated.select(*keys, "_least.*", *aggregated.columns[len(keys) + 1 :])


def count_duplicates(df: DataFrame, count_col: str = "repeats") -> DataFrame:
    """Return each distinct row with its number of occurrences in ``count_col``."""
    return df.groupBy(*df.columns).agg(count("*").alias(count_col))


def expand_duplicates(df: DataFrame, count_col: str = "repeats") -> DataFrame:
    """Invert :func:`count_duplicates`, exploding in chunks to stay within array size limits."""
    chunks = df.selectExpr(
        "*", f"explode(sequence({count_col}, 1, -{_CHUNK_SIZE})) AS _left"
    )
    expanded = chunks.selectExpr(
        "*", f"explode(sequence(1, least(_left, {_CHUNK_SIZE}))) AS _copy"
    )
    return expanded.drop(count_col, "_left", "_copy")


def create_single_row_df(
    spark: SparkSession, values: Mapping[str, object], spark_type: str
) -> DataFrame:
    """Create a single-row DataFrame with one ``spark_type`` column per entry in ``values``."""
    columns = (
        lit(value).cast(spark_type).alias(name) for name, value in values.items()
    )
    return spark.range(1, numPartitions=1).select(*columns)


def unpivot_metrics(counts: DataFrame) -> DataFrame:
    """Unpivot one row of counts into ``metric`` and ``row_count`` rows; null counts become 0."""
    return counts.fillna(0).unpivot([], counts.columns, "metric", "row_count")
