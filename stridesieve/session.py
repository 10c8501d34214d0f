"""SparkSession setup for standalone jobs. The library itself works with any session."""

from __future__ import annotations

import secrets

from pyspark.sql import SparkSession

SECRET_SETTING = "spark.stridesieve.masking.secret"
_GENERATED_SECRET_SETTING = "spark.stridesieve.masking.drawn.secret"

RECOMMENDED_SETTINGS = {
    # Let AQE split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the default INT96, this timestamp type has statistics that enable data skipping.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording the Python call site of every expression doubles the time it takes to build plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Only affects how timestamps are displayed.
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def session_builder(app_name: str = "stridesieve") -> SparkSession.Builder:
    """Return a builder with the recommended settings. The caller sets the master and resources."""
    return SparkSession.builder.appName(app_name).config(map=RECOMMENDED_SETTINGS)


def get_masking_secret(spark: SparkSession) -> str:
    """Return ``spark.stridesieve.masking.secret``, or a random session-scoped secret if unset.

    IDs masked with a random secret are secure, but cannot be linked across sessions.
    """
    secret = spark.conf.get(SECRET_SETTING, None) or spark.conf.get(
        _GENERATED_SECRET_SETTING, None
    )
    if not secret:
        secret = secrets.token_hex()
        spark.conf.set(_GENERATED_SECRET_SETTING, secret)
    return secret
