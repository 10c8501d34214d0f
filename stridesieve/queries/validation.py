"""Validation checks for phone events and device readings, run individually or in sequence."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stridesieve.console import show
from stridesieve.operators import checks, validation
from stridesieve.operators.normalize import normalize_events
from stridesieve.plans.quarantine import quarantine_events
from stridesieve.quality.events import count_failures_per_check, count_verdicts_by_user
from stridesieve.quality.sampling import sample_by_verdict
from stridesieve.queries.inputs import read_phone_tables
from stridesieve.queries.stages_sql import TABLE_CTES
from stridesieve.schemas import ACCELEROMETER
from stridesieve.sources.scratch import scratch_path
from stridesieve.sources.tables import read_table

_SELECT_EVENTS = (
    f"{TABLE_CTES} SELECT user_email, event_epoch, x, y, z, event_ts FROM phone_events"
)


def _read_raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "accelerometer").select(*ACCELEROMETER.columns)


def _report_and_get_rows(
    title: str, result: checks.Check | checks.CheckResult
) -> DataFrame:
    show(title, result.report)
    return result.rows


def _run_single_check(title: str, check: checks.Check, path: str | None) -> DataFrame:
    """Run a check, show its report, and return the normalized events that pass.

    With ``path``, the rows and report are computed in a single pass. Without it, no raw events
    are written to disk.
    """
    return normalize_events(
        _report_and_get_rows(title, check.stored(path) if path else check)
    )


DROP_NULL_AXES_SQL = f"{_SELECT_EVENTS} WHERE NOT lacks_axis"


def drop_null_axes(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Drop raw events with a null axis and report the number dropped."""
    return _run_single_check(
        "Null check", checks.check_nulls(_read_raw_events(spark, data_dir)), path
    )


DROP_OUT_OF_RANGE_AXES_SQL = f"{_SELECT_EVENTS} WHERE in_range"


def drop_out_of_range_axes(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Keep raw events with all axes in [-5, 5] g and report the number out of range."""
    return _run_single_check(
        "Range check", checks.check_range(_read_raw_events(spark, data_dir)), path
    )


DEDUPE_SENSOR_EVENTS_SQL = f"""{_SELECT_EVENTS}
QUALIFY row_number() OVER (
    PARTITION BY user_email, event_epoch ORDER BY x NULLS LAST, y NULLS LAST, z NULLS LAST) = 1"""


def dedupe_sensor_events(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Deduplicate raw events by user and timestamp, and report the number dropped."""
    check = checks.check_duplicates(_read_raw_events(spark, data_dir))
    return _run_single_check("Duplicate check", check, path)


CONSENT_ENFORCED_SQL = (
    f"{_SELECT_EVENTS} JOIN people ON email = user_email AND consent <= event_epoch"
)


def consent_enforced(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Keep raw events at or after research consent and report no-consent and pre-consent counts."""
    check = checks.check_consent(*read_phone_tables(spark, data_dir))
    return _run_single_check("Consent check", check, path)


ACCELEROMETER_VALIDATED_SQL = f"{TABLE_CTES} SELECT * FROM validated"


def accelerometer_validated(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Write the events that pass all four checks and report the number dropped by each check."""
    path = path or scratch_path(spark, "accelerometer_validated")
    result = validation.write_validated(*read_phone_tables(spark, data_dir), path)
    return _report_and_get_rows("Validation summary", result)


VALIDATION_SUMMARY_SQL = f"""{TABLE_CTES}
UNPIVOT (
    SELECT *, total_rows - (SELECT count(*) FROM validated) AS dropped_rows
    FROM (SELECT count(*) AS total_rows, count(*) FILTER (lacks_axis) AS null_axis_rows,
                 count(*) FILTER (NOT lacks_axis AND NOT in_range) AS out_of_range_rows,
                 count(*) FILTER (in_range) - (SELECT count(*) FROM unique_events) AS duplicate_rows
          FROM phone_events),
         (SELECT count(*) FILTER (consent IS NULL) AS no_consent_rows,
                 count(*) FILTER (event_epoch < consent) AS pre_consent_rows,
                 count(consent) FILTER (event_epoch IS NULL) AS unclassified_rows
          FROM unique_events LEFT JOIN people ON email = user_email))
ON COLUMNS(*) INTO NAME metric VALUE row_count"""


def validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events dropped by each check, to make data loss visible."""
    return validation.summarize_validation(*read_phone_tables(spark, data_dir))


STANDALONE_CHECK_COUNTS_SQL = f"""{TABLE_CTES}
UNPIVOT (
    FROM (SELECT count(*) FILTER (lacks_axis) AS null_axis_rows,
                 count(*) FILTER (NOT in_range) AS out_of_range_rows,
                 count(*) - count(DISTINCT (user_email, event_epoch)) AS duplicate_rows
          FROM phone_events),
         (SELECT count(*) FILTER (consent IS NULL) AS no_consent_rows,
                 count(*) FILTER (event_epoch < consent) AS pre_consent_rows
          FROM phone_events LEFT JOIN people ON email = user_email))
ON COLUMNS(*) INTO NAME metric VALUE row_count"""


def standalone_check_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each check's failures independently, so earlier checks do not mask them."""
    return count_failures_per_check(*read_phone_tables(spark, data_dir))


REJECTED_EVENTS_SQL = f"""{TABLE_CTES}
SELECT user_email, event_epoch, x, y, z, verdict AS reject_reason
FROM verdicts WHERE verdict != 'kept'"""


def rejected_events(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Quarantine all rejected events, recording the first failed check as the reject reason."""
    path = path or scratch_path(spark, "quarantine")
    return quarantine_events(*read_phone_tables(spark, data_dir), path)


VALIDATION_BY_USER_SQL = f"""{TABLE_CTES}
SELECT user_email, count(*) AS total_rows,
       count(*) FILTER (verdict = 'null_axis') AS null_axis_rows,
       count(*) FILTER (verdict = 'out_of_range') AS out_of_range_rows,
       count(*) FILTER (verdict = 'duplicate') AS duplicate_rows,
       count(*) FILTER (verdict = 'no_consent') AS no_consent_rows,
       count(*) FILTER (verdict = 'unclassified') AS unclassified_rows,
       count(*) FILTER (verdict = 'pre_consent') AS pre_consent_rows,
       count(*) FILTER (verdict = 'kept') AS kept_rows
FROM verdicts GROUP BY user_email"""


def validation_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each user's events by validation outcome."""
    return count_verdicts_by_user(*read_phone_tables(spark, data_dir))


def validation_audit_sample(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Return a reproducible stratified audit sample of 100 events per validation outcome."""
    classified_events = validation.classify_events(*read_phone_tables(spark, data_dir))
    return sample_by_verdict(classified_events, size=100, seed=seed)


STEP_TRAINER_VALIDATED_SQL = f"{TABLE_CTES} SELECT * FROM clean_readings"


def step_trainer_validated(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Write readings that pass the null, range and duplicate checks, and report drops per check."""
    path = path or scratch_path(spark, "step_trainer_validated")
    check = validation.validate_readings(read_table(spark, data_dir, "step_trainer"))
    return _report_and_get_rows("Reading checks", check.stored(path))
