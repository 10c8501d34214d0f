"""Sessionization, features and aggregates for the validated and curated signals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stridesieve.analytics import clipping, cohort, distance, motion
from stridesieve.operators.alignment import curate_with_counts, build_curated_points
from stridesieve.operators.validation import clean_readings
from stridesieve.queries.inputs import read_valid_events, read_sensor_tables
from stridesieve.queries.stages_sql import TABLE_CTES
from stridesieve.sources.tables import read_table

RECORDING_SESSIONS_SQL = f"""{TABLE_CTES},
pauses AS (
    SELECT *,
           event_epoch - lag(event_epoch) OVER (PARTITION BY user_email ORDER BY event_ts) AS pause
    FROM valid_events)
SELECT user_email, min(event_ts) AS start_ts, max(event_ts) AS end_ts, count(*) AS event_count,
       avg(magnitude) AS mean_magnitude, max(magnitude) AS peak_magnitude
FROM (SELECT *, count(*) FILTER (pause >= 300) OVER (PARTITION BY user_email ORDER BY event_ts)
                AS session_no FROM pauses)
GROUP BY user_email, session_no"""


def recording_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's events with a five-minute gap and report length and intensity."""
    return motion.sessions(read_valid_events(spark, data_dir))


ROLLING_MOTION_SQL = f"""{TABLE_CTES}
SELECT user_email, event_ts, count(*) OVER w AS event_count,
       avg(magnitude) OVER w AS mean_magnitude, max(magnitude) OVER w AS peak_magnitude
FROM valid_events
WINDOW w AS (PARTITION BY user_email ORDER BY event_epoch RANGE 59 PRECEDING)"""


def rolling_motion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth each user's motion signal over a trailing one-minute window."""
    return motion.compute_rolling_motion(read_valid_events(spark, data_dir))


_CLIPPING_PASSES = ", ".join(
    f"""pass_{iteration + 1} AS (
        FROM pass_{iteration} WINDOW w AS (PARTITION BY user_email)
        QUALIFY abs(magnitude - avg(magnitude) OVER w)
                <= 3 * stddev_pop(magnitude) OVER w + 1e-9)"""
    for iteration in range(10)
)
CLIPPED_MOTION_LIMITS_SQL = f"""{TABLE_CTES},
pass_0 AS (
    SELECT user_email, magnitude, count(*) OVER (PARTITION BY user_email) AS event_count
    FROM valid_events),
{_CLIPPING_PASSES}
SELECT user_email, event_count, count(*) AS kept_count, avg(magnitude) AS mean_magnitude,
       avg(magnitude) + 3 * stddev_pop(magnitude) AS upper_limit
FROM pass_10 GROUP BY ALL"""


def clipped_motion_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a sigma-clipped outlier threshold per user, tighter than the fixed range allows."""
    return clipping.compute_sigma_clipped_limits(read_valid_events(spark, data_dir))


MOTION_MINUTE_FEATURES_SQL = f"""{TABLE_CTES}
SELECT email, serial_number, date_trunc('minute', event_ts) AS minute_start,
       count(*) AS point_count, avg(magnitude) AS mean_magnitude,
       stddev_pop(magnitude) AS sd_magnitude, max(magnitude) AS peak_magnitude,
       avg(distance) AS mean_distance, max(distance) - min(distance) AS distance_range
FROM points GROUP BY ALL"""


def motion_minute_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate curated motion and distance into per-minute features for analytics and models."""
    return distance.compute_minute_features(
        build_curated_points(*read_sensor_tables(spark, data_dir))
    )


DEVICE_DISTANCE_BASELINE_SQL = f"""{TABLE_CTES}
SELECT serial_number, count(*) AS reading_count, baseline,
       median(abs(distance_from_object - baseline)) AS swing
FROM (SELECT *, median(distance_from_object) OVER (PARTITION BY serial_number) AS baseline
      FROM clean_readings)
GROUP BY ALL"""


def device_distance_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each device's baseline (median) distance and median absolute deviation."""
    return distance.compute_baselines(
        clean_readings(read_table(spark, data_dir, "step_trainer"))
    )


DAILY_STEP_COUNTS_SQL = f"""{TABLE_CTES},
heights AS (
    SELECT *, distance > median(distance) OVER (PARTITION BY email, serial_number) + 5 AS raised
    FROM points)
SELECT email, serial_number, event_ts::DATE AS event_day, count(*) AS point_count,
       count(*) FILTER (is_step) AS step_count
FROM (SELECT *, raised AND NOT lag(raised) OVER w
                AND event_ts - lag(event_ts) OVER w <= INTERVAL 2 SECONDS AS is_step
      FROM heights WINDOW w AS (PARTITION BY email, serial_number ORDER BY event_ts))
GROUP BY ALL"""


def daily_step_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each user's daily steps, detected when the distance rises above its baseline."""
    return distance.count_daily_steps(
        build_curated_points(*read_sensor_tables(spark, data_dir))
    )


DISTANCE_GAP_FILL_SQL = f"""{TABLE_CTES},
gaps AS (
    SELECT serial_number, sensor_ts FROM readings
    WHERE serial_number IS NOT NULL AND sensor_ts IS NOT NULL
    EXCEPT SELECT serial_number, sensor_ts FROM clean_readings)
SELECT serial_number, sensor_ts,
       CASE WHEN behind <= 10000000 AND ahead <= 10000000
            THEN (earlier * ahead + later * behind) / (behind + ahead) END AS filled_distance
FROM (SELECT g.*, a.distance_from_object AS earlier, b.distance_from_object AS later,
             epoch_us(g.sensor_ts) - epoch_us(a.sensor_ts) AS behind,
             epoch_us(b.sensor_ts) - epoch_us(g.sensor_ts) AS ahead
      FROM gaps g
      ASOF LEFT JOIN clean_readings a
           ON a.serial_number = g.serial_number AND g.sensor_ts > a.sensor_ts
      ASOF LEFT JOIN clean_readings b
           ON b.serial_number = g.serial_number AND g.sensor_ts < b.sensor_ts)"""


def distance_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate missing or out-of-range distances from the same device's adjacent readings."""
    return distance.interpolate_gaps(read_table(spark, data_dir, "step_trainer"))


AGE_BAND_ACTIVITY_SQL = f"""{TABLE_CTES},
banded AS (
    SELECT DISTINCT *, year(event_ts) - year(birth_day_date) AS age,
           if(age BETWEEN 0 AND 119, age // 10 * 10 || '-' || age // 10 * 10 + 9, 'unknown')
               AS band,
           strftime(event_ts, '%Y-%m') AS period
    FROM curated)
SELECT coalesce(band, 'all') AS age_band, coalesce(period, 'all') AS event_month,
       count(*) AS row_count, count(DISTINCT email) AS user_count,
       avg(sqrt(x * x + y * y + z * z)) AS mean_magnitude,
       avg(distance_from_object) FILTER (distance_from_object BETWEEN 20 AND 200) AS mean_distance
FROM banded GROUP BY ROLLUP (band, period) HAVING count(*) > 0"""


def age_band_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the research cohort's activity by age band and month, with subtotals."""
    return cohort.activity_by_age(
        curate_with_counts(*read_sensor_tables(spark, data_dir)).drop("repeats")
    )
