"""Data profiling for the input tables and the stored curated table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_distinct,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnull,
    lit,
    posexplode,
    row_number,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from stridesieve.functions.times import DAY, HOUR, arrival_delay, instant, month_label
from stridesieve.operators.alignment import MATCH_KEY, readings_by_second
from stridesieve.operators.consent import (
    USER_KEY,
    select_by_user_email,
    release_with_pairing_counts,
)
from stridesieve.operators.normalize import normalize_readings
from stridesieve.operators.projection import (
    unpivot_metrics,
    count_duplicates,
    union_all,
)
from stridesieve.operators.validation import filter_valid_axes
from stridesieve.schemas import Feed
from stridesieve.settings import DEFAULTS, Settings

HEADLINE_COUNTS = (
    "customers",
    "accelerometer_raw",
    "accelerometer_validated",
    "curated",
)

# Maps each arrival delay band to its exclusive upper bound in seconds.
DELAY_BANDS = {
    "negative": 0,
    "under_hour": HOUR,
    "under_day": DAY,
    "under_week": 7 * DAY,
}

# 2 ** 14 buckets give a standard error below 1% in an HLL sketch of about 16 KB.
SKETCH_BITS = 14


def profile_columns(tables: Mapping[Feed, DataFrame]) -> DataFrame:
    """Compute row, null and exact distinct counts per declared column, in one pass per table."""
    profiles = []
    for feed, df in tables.items():
        stats_exprs = [
            f"""struct('{feed.name}' AS table_name,
                       '{field.column}' AS column_name,
                       {field.required} AS is_required,
                       count(*) AS row_count,
                       count_if({field.column} IS NULL) AS null_count,
                       count(DISTINCT {field.column}) AS distinct_count)"""
            for field in feed.fields
        ]
        summary = df.agg(array(*map(expr, stats_exprs)).alias("columns"))
        profiles.append(summary.select(inline("columns")))
    return union_all(*profiles)


def summarize_arrival_delays(
    events: DataFrame, readings: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the count and share of each sensor feed's rows per arrival delay band."""
    event_delays = events.select(
        lit("accelerometer"), arrival_delay(instant("event_epoch"))
    )
    reading_delays = normalize_readings(readings, settings).select(
        lit("step_trainer"), arrival_delay("sensor_ts")
    )
    band = when(isnull("delay"), "unknown")
    for name, upper_bound in DELAY_BANDS.items():
        band = band.when(col("delay") < upper_bound, name)
    delays = event_delays.union(reading_delays).toDF("feed", "delay")
    counts = delays.groupBy("feed", band.otherwise("longer").alias("delay_band")).agg(
        count("*").alias("row_count")
    )
    feed_total = F.sum("row_count").over(Window.partitionBy("feed"))
    return counts.withColumn("feed_share", col("row_count") / feed_total)


def build_headline_metrics(*counts: DataFrame) -> DataFrame:
    """Return the five row counts that summarize a run, as ``metric`` and ``row_count``.

    The arguments are single-row DataFrames that together provide the ``HEADLINE_COUNTS`` columns.
    """
    totals = union_all(*counts).agg(
        *(F.sum(name).alias(name) for name in HEADLINE_COUNTS)
    )
    dropped = expr("accelerometer_raw - coalesce(accelerometer_validated, 0)")
    return unpivot_metrics(totals.withColumn("accelerometer_dropped", dropped))


def compute_run_metrics(
    events: DataFrame,
    customers: DataFrame,
    readings: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute the headline metrics of an exact-alignment run without building its tables.

    Events are validated once. Duplicate customers and readings are counted and applied as
    multipliers. See :func:`build_headline_metrics` for the output format.
    """
    devices = count_duplicates(select_by_user_email(customers, "serial_number"))
    is_first = (
        row_number().over(Window.partitionBy(*USER_KEY).orderBy("serial_number")) == 1
    )
    devices = devices.withColumn("is_first_device", is_first)
    device_events = release_with_pairing_counts(
        filter_valid_axes(events, settings), customers, devices, settings=settings
    )
    reading_counts = count_duplicates(
        readings_by_second(readings, settings).select(*MATCH_KEY), "readings"
    )
    output_counts = device_events.join(reading_counts, MATCH_KEY, "left").selectExpr(
        "sum(if(is_first_device, pairings, 0)) AS accelerometer_validated",
        "sum(pairings * repeats * readings) AS curated",
    )
    return build_headline_metrics(
        row_count(customers, "customers"),
        row_count(events, "accelerometer_raw"),
        output_counts,
    )


def row_count(df: DataFrame, column_name: str) -> DataFrame:
    """Return the row count as a lazily evaluated single-row DataFrame."""
    return df.groupBy().count().toDF(column_name)


def rows_as_json(df: DataFrame, limit: int = 10) -> DataFrame:
    """Return up to ``limit`` rows as ``row_no`` and ``row_json``, untruncated and with nulls."""
    options = {
        "ignoreNullFields": "false",
        "timeZone": "UTC",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    }
    json_rows = df.limit(limit).agg(
        collect_list(to_json(struct("*"), options)).alias("rows")
    )
    numbered_rows = json_rows.select(posexplode(sort_array("rows")))
    return numbered_rows.selectExpr("pos + 1 AS row_no", "col AS row_json")


def summarize_curated(curated: DataFrame) -> DataFrame:
    """Return the curated table's row count, time range and device count as a single row."""
    return curated.agg(
        count("*").alias("row_count"),
        F.min("event_ts").alias("min_ts"),
        F.max("event_ts").alias("max_ts"),
        count_distinct("serial_number").alias("devices"),
    )


def preview_curated(curated: DataFrame, limit: int = 10) -> DataFrame:
    """Return the first rows by device and time. Other columns break ties deterministically."""
    sort_columns = dict.fromkeys(["serial_number", "event_ts", *curated.columns])
    return curated.orderBy(*sort_columns).limit(limit)


def monthly_sketches(curated: DataFrame) -> DataFrame:
    """Compute the row count and mergeable HLL sketches of devices and users per UTC month."""
    # HLL sketches ignore empty strings, so hash the values first.
    return curated.groupBy(month_label("event_ts").alias("event_month")).agg(
        count("*").alias("row_count"),
        hll_sketch_agg(xxhash64("serial_number"), SKETCH_BITS).alias("devices"),
        hll_sketch_agg(xxhash64("email"), SKETCH_BITS).alias("users"),
    )


def estimate_from_sketches(sketches: DataFrame) -> DataFrame:
    """Estimate distinct devices and users per month and overall (``all``) from the sketches."""
    overall = sketches.agg(
        lit("all").alias("event_month"),
        F.sum("row_count").alias("row_count"),
        hll_union_agg("devices", allowDifferentLgConfigK=True).alias("devices"),
        hll_union_agg("users", allowDifferentLgConfigK=True).alias("users"),
    )
    return (
        union_all(sketches, overall)
        .fillna(0)
        .select(
            "event_month",
            "row_count",
            hll_sketch_estimate("devices").alias("approx_devices"),
            hll_sketch_estimate("users").alias("approx_users"),
        )
    )
