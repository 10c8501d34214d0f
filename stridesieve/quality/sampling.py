"""Deterministic fixed-size sampling, stratified by validation verdict."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    pmod,
    row_number,
    xxhash64,
)

from stridesieve.schemas import ACCELEROMETER

EARLY_LIMIT = 1_000
SHARDS = 1_024


def sample_by_verdict(verdicts: DataFrame, size: int = 100, seed: int = 0) -> DataFrame:
    """Sample ``size`` rows per verdict, uniformly and without replacement.

    Each row gets an exponentially distributed sampling key (the ``wait`` column), derived from its
    values and the seed, and the rows with the smallest keys are selected. Duplicate rows are
    counted first and their keys generated as ascending order statistics: with ``n`` copies
    remaining, the spacing to the next key is scaled by ``1 / n``. The sample is therefore
    independent of row order and partitioning, and a heavily duplicated row needs only ``size``
    draws.
    """
    columns = ACCELEROMETER.columns
    duplicate_counts = verdicts.groupBy(*columns, "verdict").count()
    hash_inputs = ", ".join(f"{name}, {name} IS NULL" for name in columns)

    def build_spacing_sql(copy_index: str) -> str:
        random_bits = (
            f"shiftrightunsigned(xxhash64({seed}L, {hash_inputs}, {copy_index}), 11)"
        )
        return f"-ln(({random_bits} + 1) / pow(2, 53)) / (count - {copy_index})"

    def keep_smallest_keys(df: DataFrame) -> DataFrame:
        # Spark pushes a small limit down to each task before the shuffle. Apply larger limits per
        # shard first. Either way, few rows reach the final per-verdict window.
        shard = pmod(xxhash64("wait"), SHARDS)
        for partition_cols in ([["verdict", shard]] if size > EARLY_LIMIT else []) + [
            ["verdict"]
        ]:
            rank = row_number().over(
                Window.partitionBy(*partition_cols).orderBy("wait", *columns)
            )
            df = df.withColumn("place", rank).filter(col("place") <= size)
        return df

    # A row's duplicates can only be sampled if its first copy is.
    candidates = keep_smallest_keys(
        duplicate_counts.withColumn("wait", expr(build_spacing_sql("0L")))
    )
    sampling_keys_sql = f"""
        aggregate(
            sequence(1L, least(count, {size})),
            CAST(array() AS array<double>),
            (waits, n) -> array_append(
                waits, coalesce(try_element_at(waits, -1), 0) + {build_spacing_sql("(n - 1)")}))"""
    sampled_rows = keep_smallest_keys(
        candidates.withColumn("wait", explode(expr(sampling_keys_sql)))
    )
    verdict_counts = duplicate_counts.groupBy("verdict").agg(
        F.sum("count").alias("verdict_rows")
    )
    sample = sampled_rows.join(broadcast(verdict_counts), "verdict")
    return sample.select("verdict", "verdict_rows", *columns)
