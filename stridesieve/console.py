"""Console output for job reports."""

from __future__ import annotations

from pyspark.sql import DataFrame


def show(title: str, df: DataFrame, limit: int = 20) -> None:
    """Print a title and the first ``limit`` rows of a DataFrame without truncating values."""
    print(title)
    df.show(limit, truncate=False)
