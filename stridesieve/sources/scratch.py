"""Intermediate tables in the cluster's shared checkpoint directory.

These tables survive executor loss. Downstream DataFrames read them lazily, so the library never
deletes them; configure a retention policy on the directory.
"""

from __future__ import annotations

import os
import re
import uuid

from pyspark.sql import DataFrame, SparkSession

from stridesieve.sources.tables import store

SCRATCH_DIR_ENV_VAR = "STRIDESIEVE_SCRATCH_DIR"


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under ``spark.checkpoint.dir``.

    In local mode with no checkpoint directory, fall back to ``$STRIDESIEVE_SCRATCH_DIR``, then to
    ``scratch`` in the warehouse directory.
    """
    return f"{_get_scratch_root(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write a DataFrame and read it back to truncate its lineage and expose size statistics."""
    return store(df, scratch_path(df.sparkSession, prefix), mode="errorifexists")


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
    return os.environ.get(SCRATCH_DIR_ENV_VAR) or f"{warehouse_dir}/scratch"
