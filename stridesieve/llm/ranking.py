"""Top-k selection and bounded sampling for tables of any size.

A plain sort with a limit sends that many rows from every partition to one task. These helpers
prefilter on a threshold, so that task receives few rows beyond the final result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import floor, lit, log2

_LEVELS_PER_DOUBLING = 16


def top_k_by_weight(
    df: DataFrame, weight: Column, limit: int, *tiebreakers: str
) -> DataFrame:
    """Return the top ``limit`` rows by descending positive weight, then by ``tiebreakers``."""
    weight_bin = floor(log2(weight) * _LEVELS_PER_DOUBLING)
    total = 0
    for min_bin, count in sorted(
        df.groupBy(weight_bin).count().collect(), reverse=True
    ):
        total += count
        if total >= limit:
            df = df.filter(weight_bin >= min_bin)
            break
    return df.orderBy(weight.desc(), *tiebreakers).limit(limit)


def among_smallest_hashes(hash_col: Column, limit: int, n_rows: float) -> Column:
    """Return a predicate matching about the ``2 * limit`` smallest of ``n_rows`` 64-bit hashes."""
    fraction = 2 * limit / max(n_rows, 1)
    return hash_col < int(fraction * 2**64) - 2**63 if fraction < 1 else lit(True)
