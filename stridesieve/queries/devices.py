"""Phone-to-device alignment diagnostics: missing readings, clock errors and unclear ownership."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stridesieve.operators.customer_records import union_customer_records
from stridesieve.quality import clocks, coverage, ownership
from stridesieve.queries.inputs import read_customer_tables, read_sensor_tables
from stridesieve.queries.stages_sql import TABLE_CTES

UNALIGNED_EVENTS_SQL = f"""{TABLE_CTES}
SELECT user_email, event_ts,
       CASE WHEN user_email NOT IN (SELECT email FROM links) THEN 'no_device'
            WHEN user_email NOT IN (SELECT email FROM owned_readings WHERE email IS NOT NULL)
                THEN 'silent_device'
            ELSE 'no_reading' END AS cause
FROM valid_events v ANTI JOIN curated c ON c.email = user_email AND c.event_ts = v.event_ts"""


def unaligned_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid events that curation drops because no reading matches, with the cause."""
    return coverage.find_unmatched_events(*read_sensor_tables(spark, data_dir))


ALIGNMENT_COVERAGE_SQL = f"""{TABLE_CTES}
SELECT serial_number, date_trunc('month', moment)::DATE AS month_start,
       count(on_phone) AS event_instants, count(on_device) AS reading_instants,
       count(on_phone + on_device) AS matched_instants,
       count(on_phone + on_device) / nullif(count(on_phone), 0) AS coverage
FROM (SELECT DISTINCT serial_number, event_ts AS moment, 1 AS on_phone
      FROM valid_events JOIN links ON email = user_email)
FULL JOIN (SELECT DISTINCT serial_number, sensor_ts AS moment, 1 AS on_device FROM readings
           WHERE serial_number IS NOT NULL AND sensor_ts IS NOT NULL) USING (serial_number, moment)
GROUP BY ALL"""


def alignment_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the match rate between phone events and device readings per device and month."""
    return coverage.compute_monthly_coverage(*read_sensor_tables(spark, data_dir))


_ZONE_OFFSET_CTES = f"""{TABLE_CTES},
votes AS (
    SELECT serial_number, minutes::INT AS minutes, count(*) AS matches
    FROM (SELECT *, clock - to_minutes(minutes) AS event_ts
          FROM (SELECT DISTINCT serial_number, try_cast(part.clock AS TIMESTAMP) AS clock
                FROM readings WHERE part.suffix = ''), range(-720, 841, 30) AS zones(minutes))
    JOIN (SELECT DISTINCT serial_number, event_ts
          FROM phone_events JOIN links ON email = user_email)
    USING (serial_number, event_ts) GROUP BY ALL),
offsets AS (
    SELECT serial_number,
           first(minutes ORDER BY matches DESC, abs(minutes - 660), minutes) AS offset_minutes,
           max(matches) AS best_matches, max(if(minutes = 660, matches, 0)) AS default_matches
    FROM votes GROUP BY serial_number)"""

DEVICE_ZONE_OFFSETS_SQL = f"{_ZONE_OFFSET_CTES} SELECT * FROM offsets"


def device_zone_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each device's actual UTC offset. Assuming the wrong one silently drops readings."""
    return clocks.zone_offsets(*read_sensor_tables(spark, data_dir))


CURATED_ZONE_CORRECTED_SQL = f"""{_ZONE_OFFSET_CTES}
SELECT email, customer_name, birth_day_date, serial_number, event_ts, x, y, z, distance_from_object,
       offset_minutes
FROM validated JOIN people ON email = user_email
JOIN (SELECT serial_number, distance_from_object, offset_minutes, sensor_ts + to_minutes(
                 if(part.suffix = '', coalesce(660 - offset_minutes, 0), 0)) AS event_ts
      FROM readings LEFT JOIN offsets USING (serial_number)) USING (serial_number, event_ts)"""


def curated_zone_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate using each device's inferred UTC offset to recover misaligned readings."""
    return clocks.curate_with_zone_correction(*read_sensor_tables(spark, data_dir))


_CLOCK_SKEW_CTES = f"""{TABLE_CTES},
lags AS (
    SELECT email, serial_number, shift::INT AS lag_seconds, count(*) AS pair_count,
           corr(magnitude, distance_from_object) AS correlation
    FROM valid_events JOIN links ON email = user_email
    JOIN (SELECT *, sensor_ts - to_seconds(shift) AS event_ts
          FROM clean_readings, range(-5, 6) AS shifts(shift)) USING (serial_number, event_ts)
    GROUP BY ALL
    HAVING count(*) >= 30 AND min(magnitude) < max(magnitude)
       AND min(distance_from_object) < max(distance_from_object)),
best_lags AS (
    SELECT * FROM lags
    QUALIFY correlation >= max(correlation) OVER (PARTITION BY email, serial_number) - 1e-9),
skews AS (
    SELECT * FROM best_lags
    QUALIFY row_number() OVER (
        PARTITION BY email, serial_number ORDER BY abs(lag_seconds), lag_seconds) = 1)"""

DEVICE_CLOCK_SKEW_SQL = f"{_CLOCK_SKEW_CTES} SELECT * FROM skews"


def device_clock_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many seconds each device's clock leads the phone's, using cross-correlation."""
    skews = clocks.estimate_clock_skews(
        clocks.compute_lag_correlations(*read_sensor_tables(spark, data_dir))
    )
    return skews.drop("is_confirmed")


CURATED_CLOCK_CORRECTED_SQL = f"""{_CLOCK_SKEW_CTES},
confirmed AS (
    SELECT * FROM skews s ANTI JOIN lags rival
    ON rival.email = s.email AND rival.serial_number = s.serial_number
       AND rival.lag_seconds != s.lag_seconds AND rival.pair_count >= s.pair_count),
shifted AS (
    SELECT *, sensor_ts - to_seconds(coalesce(lag_seconds, 0)) AS phone_ts
    FROM owned_readings LEFT JOIN confirmed USING (email, serial_number))
SELECT email, customer_name, birth_day_date, serial_number, event_ts, x, y, z, distance_from_object,
       coalesce(lag_seconds, 0) AS lag_seconds
FROM validated JOIN shifted ON email = user_email AND phone_ts = event_ts"""


def curated_clock_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate with device clock skew corrected so that events join to the right readings."""
    tables = read_sensor_tables(spark, data_dir)
    return clocks.curate_with_clock_correction(
        *tables, clocks.estimate_clock_skews(clocks.compute_lag_correlations(*tables))
    )


ORPHAN_DEVICE_MATCHING_SQL = f"""{TABLE_CTES},
orphan_instants AS (
    SELECT serial_number, sensor_ts, count(*) OVER (PARTITION BY serial_number) AS device_instants
    FROM readings ANTI JOIN people USING (serial_number)
    WHERE serial_number IS NOT NULL AND sensor_ts IS NOT NULL GROUP BY serial_number, sensor_ts)
SELECT serial_number, user_email, count(DISTINCT event_ts) AS shared_instants, device_instants
FROM orphan_instants JOIN phone_events ON event_ts = sensor_ts AND user_email IS NOT NULL
GROUP BY serial_number, user_email, device_instants HAVING shared_instants >= 10
QUALIFY row_number() OVER (
    PARTITION BY serial_number ORDER BY shared_instants DESC, user_email) = 1"""


def orphan_device_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest an owner for each orphan device based on timestamp overlap with phone events."""
    return ownership.suggest_owners(*read_sensor_tables(spark, data_dir))


SHARED_DEVICE_GROUPS_SQL = f"""{TABLE_CTES},
holdings AS (
    SELECT DISTINCT email, serial_number FROM records WHERE serial_number != '000000000000'),
reach(email, other) AS (
    SELECT DISTINCT email, email FROM records
    UNION
    SELECT reach.email, b.email FROM reach
    JOIN holdings a ON a.email = reach.other JOIN holdings b USING (serial_number))
SELECT reach.email, min(other) AS group_email, count(DISTINCT other) AS group_accounts,
       count(DISTINCT serial_number) AS group_devices
FROM reach LEFT JOIN holdings ON holdings.email = other GROUP BY reach.email"""


def shared_device_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts linked by shared or reassigned devices, where readings may be misattributed."""
    return ownership.group_linked_accounts(
        union_customer_records(*read_customer_tables(spark, data_dir))
    )
