"""Demographic summaries of the research cohort."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when, year

from stridesieve.functions.rules import distance_in_range, magnitude
from stridesieve.functions.times import month_label, utc_day
from stridesieve.schemas import DISTANCE
from stridesieve.settings import DEFAULTS, Settings

MAX_AGE = 119


def activity_by_age(curated_df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Roll up distinct curated rows by 10-year age band and UTC month. Subtotals use ``all``."""
    age = year(utc_day("event_ts")) - year("birth_day_date")
    decade = when(age.between(0, MAX_AGE), age - age % 10).alias("decade")
    distance = when(distance_in_range(settings), col(DISTANCE))
    per_user_df = (
        curated_df.distinct()
        .groupBy(decade, month_label("event_ts").alias("month"), "email")
        .agg(
            count("*").alias("row_count"),
            F.sum(magnitude()).alias("magnitude_sum"),
            count(distance).alias("distance_count"),
            F.sum(distance).alias("distance_sum"),
        )
        .withColumn(
            "band", expr("coalesce(concat(decade, '-', decade + 9), 'unknown')")
        )
    )
    totals_df = per_user_df.rollup("band", "month").agg(
        expr("sum(row_count) AS row_count"),
        expr("count(DISTINCT email) AS user_count"),
        expr("sum(magnitude_sum) / sum(row_count) AS mean_magnitude"),
        expr("try_divide(sum(distance_sum), sum(distance_count)) AS mean_distance"),
    )
    labelled_df = totals_df.filter("row_count > 0").fillna("all", ["band", "month"])
    return labelled_df.withColumnsRenamed({"band": "age_band", "month": "event_month"})
