from datetime import date, datetime, timezone

import pytest
from pyspark.sql.functions import unix_micros, unix_seconds

from stridesieve.functions.times import (
    parse_device_timestamp,
    instant,
    parse_date_prefix,
    utc_period,
)
from tests.frames import BASE_EPOCH, configured, make_df, to_micros


def parse_utc_micros(text):
    return to_micros(
        datetime.fromisoformat(text).replace(tzinfo=timezone.utc).timestamp()
    )


def evaluate_expression(spark, data_type, values, expression):
    df = make_df(spark, f"value {data_type}", [(value,) for value in values])
    return dict(df.select("value", expression).collect())


@pytest.mark.parametrize(
    "session_zone", ["UTC", "Australia/Sydney", "America/St_Johns"]
)
def test_device_timestamp_parsing_is_independent_of_session_timezone(
    spark, session_zone
):
    expected = {
        "2025-05-04T09:00:07": parse_utc_micros("2025-05-03 22:00:07"),
        "  2025-05-04 09:00:07.5 ": parse_utc_micros("2025-05-03 22:00:07.500"),
        "2025-05-04T09:00:07Z": parse_utc_micros("2025-05-04 09:00:07"),
        "2025-05-04T09:00:07.250000-03:30": parse_utc_micros("2025-05-04 12:30:07.250"),
        "2025-03-09T02:30:00": parse_utc_micros("2025-03-08 15:30:00"),
        "1969-12-31T23:59:59": parse_utc_micros("1969-12-31 12:59:59"),
    }
    invalid_values = [
        None,
        "",
        "now",
        "2025-05-04",
        "2025-05-04T09:00",
        "2025-5-4T09:00:07",
        "2025-02-30T00:00:00",
        "2025-05-04T24:00:00",
        "2025-05-04T09:00:60",
        "2025-05-04T09:00:07.1234567",
        "2025-05-04T09:00:07+1100",
        "2025-05-04T09:00:07+25:00",
        "2025-05-04T09:00:07 UTC",
        "2025-05-04T09:00:07\n",
        "\t2025-05-04T09:00:07",
    ]
    expected |= dict.fromkeys(invalid_values)
    with configured(spark, {"spark.sql.session.timeZone": session_zone}):
        parsed = unix_micros(parse_device_timestamp("value", "+11:00"))
        assert evaluate_expression(spark, "string", expected, parsed) == expected


@pytest.mark.parametrize("fraction", ["", ".000"])
def test_named_timezone_follows_daylight_saving(spark, fraction):
    expected = {
        f"2025-01-10T12:00:00{fraction}": parse_utc_micros("2025-01-10 01:00:00"),
        f"2025-07-10T12:00:00{fraction}": parse_utc_micros("2025-07-10 02:00:00"),
        f"2025-04-06T02:30:00{fraction}": parse_utc_micros("2025-04-05 15:30:00"),
        f"2025-10-05T02:30:00{fraction}": parse_utc_micros("2025-10-04 16:30:00"),
        f"2025-10-05T03:30:00{fraction}": parse_utc_micros("2025-10-04 16:30:00"),
    }
    parsed = unix_micros(parse_device_timestamp("value", "Australia/Sydney"))
    assert evaluate_expression(spark, "string", expected, parsed) == expected


def test_parses_birth_date_prefix(spark):
    expected = {
        "1989-11-20 00:00:00": date(1989, 11, 20),
        " 1989-11-20 ": date(1989, 11, 20),
        "1989-11-20Twhenever": date(1989, 11, 20),
        "1066-10-14": date(1066, 10, 14),
    }
    expected |= dict.fromkeys(
        [None, "", "1989", "1989-11-20x", "1989-02-30", "20/11/1989"]
    )
    assert (
        evaluate_expression(spark, "string", expected, parse_date_prefix("value"))
        == expected
    )


def test_epochs_stay_distinct_in_dst_overlap_and_are_null_when_out_of_range(spark):
    expected = {
        1_775_316_600: 1_775_316_600,
        1_775_320_200: 1_775_320_200,
        2**63 - 1: None,
    }
    with configured(spark, {"spark.sql.session.timeZone": "Australia/Sydney"}):
        assert (
            evaluate_expression(
                spark, "bigint", expected, unix_seconds(instant("value"))
            )
            == expected
        )


def test_month_truncation_uses_utc(spark):
    expected = {
        BASE_EPOCH - 1: date(2025, 2, 1),
        BASE_EPOCH: date(2025, 3, 1),
        -1: date(1969, 12, 1),
    }
    assert (
        evaluate_expression(spark, "bigint", expected, utc_period(instant("value")))
        == expected
    )
