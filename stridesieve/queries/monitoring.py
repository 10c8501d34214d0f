"""Data quality reports for the input feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stridesieve.quality import events, keys, profiles
from stridesieve.queries.inputs import read_valid_events, read_sensor_tables
from stridesieve.queries.stages_sql import CUSTOMER_COLUMNS, TABLE_CTES
from stridesieve.schemas import FEEDS
from stridesieve.sources.tables import read_table, read_tables

DAILY_QUALITY_ALERTS_SQL = f"""{TABLE_CTES}
SELECT arrival_day, total_rows, bad_rows, bad_rows / total_rows AS bad_share,
       sum(bad_rows) OVER w / sum(total_rows) OVER w AS usual_share,
       coalesce(bad_rows * sum(total_rows) OVER w > 3 * total_rows * sum(bad_rows) OVER w, false)
           AS alert
FROM (SELECT make_timestamp(received_epoch * 1000000)::DATE AS arrival_day, count(*) AS total_rows,
             count(*) FILTER (in_range IS NOT TRUE) AS bad_rows
      FROM phone_events GROUP BY ALL)
WINDOW w AS (ORDER BY arrival_day
             RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)"""


def daily_quality_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily invalid event rate and flag days above 3x the prior 28-day rate."""
    return events.compute_daily_alerts(read_table(spark, data_dir, "accelerometer"))


DUPLICATE_CONFLICTS_SQL = f"""{TABLE_CTES}
SELECT user_email, event_ts, count(*) AS copies, count(DISTINCT (x, y, z)) AS variants,
       greatest(max(x) - min(x), max(y) - min(y), max(z) - min(z)) AS max_spread
FROM phone_events WHERE in_range AND user_email IS NOT NULL AND event_ts IS NOT NULL
GROUP BY user_email, event_ts HAVING variants > 1"""


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate events with conflicting values, where the deduplication tie-break matters."""
    return events.find_conflicting_duplicates(
        read_table(spark, data_dir, "accelerometer")
    )


CUSTOMER_KEY_CONFLICTS_SQL = " UNION ALL ".join(
    f"""SELECT '{key}' AS key_kind, {key} AS key_value, count(*) AS row_count,
               count(DISTINCT ({CUSTOMER_COLUMNS})) AS distinct_records,
               count(DISTINCT {other_key}) AS partners
        FROM customers WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(*) > 1"""
    for key, other_key in (("email", "serial_number"), ("serial_number", "email"))
)


def customer_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate emails and serial numbers that would fan out or misattribute curated rows."""
    return keys.find_key_conflicts(read_table(spark, data_dir, "customers"))


ORPHAN_KEYS_SQL = " UNION ALL ".join(
    f"""SELECT '{feed}' AS feed, key_value, row_count, EXISTS (
                   FROM customers WHERE lower(trim({customer_key}, ' ')) = lower(trim(key_value, ' '))
               ) AS near_match
        FROM (SELECT {feed_key} AS key_value, count(*) AS row_count FROM {feed} GROUP BY ALL)
        WHERE key_value IS NOT NULL AND NOT EXISTS (FROM customers WHERE {customer_key} = key_value)"""
    for feed, feed_key, customer_key in (
        ("accelerometer", "user_email", "email"),
        ("step_trainer", "serial_number", "serial_number"),
    )
)


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find user and device keys with no matching customer, flagging case or padding mismatches."""
    return keys.find_orphan_keys(*read_sensor_tables(spark, data_dir))


INPUT_COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{feed.name}' AS table_name, '{field.column}' AS column_name,
               {field.required} AS is_required, count(*) AS row_count,
               count(*) - count({field.column}) AS null_count,
               count(DISTINCT {field.column}) AS distinct_count
        FROM {feed.name}""" for feed in FEEDS for field in feed.fields
)


def input_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row, null and distinct counts for each input column, and whether it is required."""
    return profiles.profile_columns(
        {feed: read_table(spark, data_dir, feed.name) for feed in FEEDS}
    )


RANGE_LIMIT_SWEEP_SQL = f"""{TABLE_CTES}
SELECT limit_g, count(*) FILTER (peak > limit_g) AS out_of_range_rows,
       count(*) FILTER (peak <= limit_g) AS kept_rows,
       count(DISTINCT user_email) FILTER (peak > limit_g) AS affected_users
FROM (SELECT unnest([2, 3, 4, 5, 8, 16]) AS limit_g)
LEFT JOIN (SELECT user_email, greatest(abs(x), abs(y), abs(z)) AS peak
           FROM phone_events WHERE NOT lacks_axis) ON true
GROUP BY limit_g"""


def range_limit_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events and users affected by each candidate axis limit, to tune the range check."""
    return events.sweep_axis_limits(read_table(spark, data_dir, "accelerometer"))


STUCK_SENSOR_RUNS_SQL = f"""{TABLE_CTES}
SELECT user_email, min(event_ts) AS start_ts, max(event_ts) AS end_ts, count(*) AS event_count,
       x, y, z
FROM (SELECT *, row_number() OVER (PARTITION BY user_email ORDER BY event_ts)
                - row_number() OVER (PARTITION BY user_email, x, y, z ORDER BY event_ts) AS run
      FROM valid_events)
GROUP BY user_email, x, y, z, run HAVING count(*) >= 5"""


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of identical values from a stuck phone sensor, which validation does not catch."""
    return events.find_stuck_sensor_runs(read_valid_events(spark, data_dir))


ARRIVAL_DELAY_REPORT_SQL = f"""{TABLE_CTES}
SELECT feed,
       CASE WHEN delay IS NULL THEN 'unknown' WHEN delay < 0 THEN 'negative'
            WHEN delay < 3600 THEN 'under_hour' WHEN delay < 86400 THEN 'under_day'
            WHEN delay < 604800 THEN 'under_week' ELSE 'longer' END AS delay_band,
       count(*) AS row_count, count(*) / sum(count(*)) OVER (PARTITION BY feed) AS feed_share
FROM (SELECT 'accelerometer' AS feed, received_epoch - event_epoch AS delay FROM phone_events
      UNION ALL
      SELECT 'step_trainer', (received_epoch * 1000000 - epoch_us(sensor_ts)) / 1e6 FROM readings)
GROUP BY feed, delay_band"""


def arrival_delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize arrival delays of both sensor feeds, to decide how long to wait for late data."""
    return profiles.summarize_arrival_delays(
        *read_tables(spark, data_dir, "accelerometer", "step_trainer")
    )


HEAVY_SENDERS_SQL = """
SELECT user_email, count(*) AS approx_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM accelerometer WHERE user_email IS NOT NULL GROUP BY user_email
QUALIFY approx_rows * 200 >= total_rows"""


def heavy_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users who account for at least 0.5% of accelerometer events."""
    return events.find_heavy_senders(read_table(spark, data_dir, "accelerometer"))


def approx_axis_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of each raw axis, to check whether the range limits fit the data."""
    return events.estimate_axis_quantiles(read_table(spark, data_dir, "accelerometer"))
