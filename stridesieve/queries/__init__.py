"""Predefined queries that run each job on a directory of Parquet tables.

Each public function takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write output
use a new directory under the cluster's checkpoint directory, unless they are given a path. Where a
result can be expressed in SQL, a DuckDB reference query is defined next to the function, and the
tests check that both return the same rows.
"""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

TOPICS = (
    "curation",
    "loading",
    "validation",
    "monitoring",
    "devices",
    "upkeep",
    "streams",
    "analytics",
    "models",
)


def get_all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all predefined queries, keyed by name."""
    modules = [importlib.import_module(f"{__name__}.{topic}") for topic in TOPICS]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
