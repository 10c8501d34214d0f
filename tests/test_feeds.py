"""Tests for JSON Lines ingestion. All corrupt lines are synthetic."""

import gzip
import json
import random

import pytest

from stridesieve.plans.quarantine import quarantine_lines
from stridesieve.quality.landing import profile_json_fields, audit_files
from stridesieve.schemas import ACCELEROMETER, STEP_TRAINER
from stridesieve.sources.feeds import parse_lines, read_feed
from tests.compare import collect_sorted_rows
from tests.frames import NAN, make_df

VALID_LINE = '{"user": "a", "timestamp": 1, "x": 2}'
MALFORMED = (None, None, None, "malformed")

# Maps each input line to its expected (user_email, event_epoch, x, defect).
EVENT_LINES = {
    VALID_LINE: ("a", 1, 2.0, None),
    f" \t{VALID_LINE} ": ("a", 1, 2.0, None),
    '{"x": 1e-2, "timestamp": -3, "user": " \\u00e9\\"}"}': (' é"}', -3, 0.01, None),
    '{"user": "NaN Infinity", "timestamp": 1, "x": NaN}': (
        "NaN Infinity",
        1,
        NAN,
        None,
    ),
    '{"user": 42, "timestamp": 1, "more": {"x": 5}}': ("42", 1, None, None),
    '{"user": 61412345678.0, "timestamp": 1}': ("61412345678.0", 1, None, None),
    '{"user": 1.50, "timestamp": 1, "x": 1.50}': ("1.50", 1, 1.5, None),
    '{"user": 1e999, "timestamp": 1}': ("1e999", 1, None, None),
    '{"user": -0, "timestamp": -0}': ("-0", 0, None, None),
    '{"user": "1.50", "timestamp": 1}': ("1.50", 1, None, None),
    '{"user": [1.50,"2",NaN], "timestamp": 1}': ('[1.50,"2",NaN]', 1, None, None),
    '{"user": {"a":["b"]}, "timestamp": 1}': ('{"a":["b"]}', 1, None, None),
    '{"user": "a", "timestamp": 1, "x": "bad", "x": 3}': ("a", 1, 3.0, None),
    '{"user": "a", "timestamp": 1, "x": 3, "x": "bad"}': ("a", 1, None, "wrong_type"),
    '{"user": "a", "timestamp": 1, "x": "1.5"}': ("a", 1, None, "wrong_type"),
    '{"user": "a", "timestamp": 1, "x": "NaN"}': ("a", 1, None, "wrong_type"),
    '{"x": [1], "user": "a", "timestamp": 1}': ("a", 1, None, "wrong_type"),
    '{"user": "a", "timestamp": 3.5, "x": 2}': ("a", None, 2.0, "wrong_type"),
    '{"user": "a", "timestamp": 3.0, "x": 2}': ("a", None, 2.0, "wrong_type"),
    '{"user": "a", "timestamp": true, "x": 2}': ("a", None, 2.0, "wrong_type"),
    '{"user": "a", "timestamp": 9223372036854775808}': ("a", None, None, "wrong_type"),
    '{"USER": "a", "timestamp": 1}': (None, 1, None, "missing_required"),
    '{"user": null, "timestamp": 1}': (None, 1, None, "missing_required"),
    "{}": (None, None, None, "missing_required"),
    VALID_LINE[:-1]: MALFORMED,
    VALID_LINE + VALID_LINE: MALFORMED,
    VALID_LINE + " and more": MALFORMED,
    VALID_LINE + ', {"end": ""}': MALFORMED,
    VALID_LINE.replace('"', "'"): MALFORMED,
    VALID_LINE.replace("2", "Infinity"): MALFORMED,
    VALID_LINE.replace("2", "02"): MALFORMED,
    f"[{VALID_LINE}]": MALFORMED,
    "{1: 2}": MALFORMED,
    "null": MALFORMED,
    "gateway busy": MALFORMED,
}


def make_landing_df(spark, *lines, file_name="a.json"):
    rows = [(n, "accelerometer", file_name, line) for n, line in enumerate(lines)]
    return make_df(spark, "landing_lines", rows)


@pytest.fixture(scope="module")
def loaded(spark):
    rows = parse_lines(
        make_landing_df(spark, "", " \t ", *EVENT_LINES), ACCELEROMETER
    ).collect()
    return {
        row.line_text: (row.user_email, row.event_epoch, row.x, row.defect)
        for row in rows
    }


@pytest.mark.parametrize("line", EVENT_LINES)
def test_line_parses_to_expected_values(loaded, line):
    assert repr(loaded[line]) == repr(EVENT_LINES[line])


def test_blank_lines_are_skipped(loaded):
    assert set(loaded) == set(EVENT_LINES)


def parse_with_stdlib(line):
    """Parse a line with the standard library's JSON parser and return (epoch, x, defect)."""
    try:
        fields = json.loads(line, parse_constant={"NaN": NAN}.__getitem__)
        user, timestamp, x, y, z = map(fields.get, ["user", "timestamp", *"xyz"])
    except (ValueError, KeyError, AttributeError):
        return None, None, "malformed"
    epoch = (
        timestamp if type(timestamp) is int and -(2**63) <= timestamp < 2**63 else None
    )
    axes = [float(axis) if type(axis) in (int, float) else None for axis in (x, y, z)]
    if [epoch, *axes].count(None) > [timestamp, x, y, z].count(None):
        return epoch, axes[0], "wrong_type"
    return epoch, axes[0], "missing_required" if None in (user, epoch) else None


def test_parser_matches_stdlib_on_fuzzed_lines(spark):
    rng = random.Random(1)
    valid_lines = [
        VALID_LINE,
        '{"user":"a\\n","timestamp":17,"x":-1.5e1,"y":NaN,"k":{"z":[true,null]}}',
    ]
    fuzz_tokens = ["", *'{}[]",:\\ \t-+.e019/', "NaN", "Infinity", "null", '"x":', "é"]

    def mutate(line):
        start = rng.randrange(len(line) + 1)
        return (
            line[:start]
            + rng.choice(fuzz_tokens)
            + line[start + rng.choice([0, 1, 1, 3]) :]
        )

    lines = [mutate(rng.choice(valid_lines)) for _ in range(6000)]
    lines += map(mutate, lines[:])
    rows = parse_lines(make_landing_df(spark, *lines), ACCELEROMETER).collect()
    actual = {row.line_text: repr((row.event_epoch, row.x, row.defect)) for row in rows}
    assert actual == {line: repr(parse_with_stdlib(line)) for line in lines}


def test_long_lines_are_not_truncated(spark):
    name = 'long \\" name' * 50_000
    line = f'{{"user": "{name}", "more": {{}}, "timestamp": 7}}'
    row = parse_lines(make_landing_df(spark, line), ACCELEROMETER).first()
    assert (row.user_email, row.event_epoch) == (name.replace("\\", ""), 7)


def test_read_feed_loads_all_files_matching_feed_name(spark, tmp_path):
    def make_line(distance):
        return f'{{"distanceFromObject": {distance}}}\n'.encode()

    (tmp_path / "step_trainer.json").write_bytes(make_line(1) + make_line(2**31))
    (tmp_path / "step_trainer-[2025] {a}.json.gz").write_bytes(
        gzip.compress(make_line(2))
    )
    for distance, subdir in ((3, "step_trainer/day=1"), (4, "step_trainer_parsed")):
        (tmp_path / subdir).mkdir(parents=True)
        (tmp_path / subdir / "part").write_bytes(make_line(distance))
    distances_df = read_feed(spark, str(tmp_path), STEP_TRAINER).select(
        "distance_from_object"
    )
    assert collect_sorted_rows(distances_df) == [(None,), (1,), (2,), (3,)]


def test_quarantine_writes_raw_invalid_lines_and_parsed_valid_rows(spark, tmp_path):
    quarantined_df = quarantine_lines(
        make_landing_df(spark, VALID_LINE, " cut {", ""), str(tmp_path)
    )
    assert collect_sorted_rows(quarantined_df) == [
        (1, "accelerometer", "a.json", " cut {", "malformed")
    ]
    valid_df = spark.read.parquet(str(tmp_path / "accelerometer"))
    assert collect_sorted_rows(valid_df) == [("a", 1, 2.0, None, None)]
    assert spark.read.parquet(str(tmp_path / "customers")).isEmpty()


def test_field_profile_reports_raw_json_types(spark):
    line = (
        '{"x": 1, "x": "1", "y": 1e2, "z": NaN, "user": null, "X": [], "on": true, '
        '"timestamp": 123456789012345678901234567890, "": {"inner": 1}}'
    )
    profile_df = profile_json_fields(make_landing_df(spark, line, "broken"))
    assert {
        row.field_name: (row.json_type, row.is_declared) for row in profile_df.collect()
    } == {
        "x": ("string", True),
        "y": ("float", True),
        "z": ("float", True),
        "user": ("null", True),
        "timestamp": ("integer", True),
        "X": ("array", False),
        "on": ("boolean", False),
        "": ("object", False),
    }


def test_file_audit_classifies_lines_consistently_with_parser(spark):
    audit = audit_files(make_landing_df(spark, "", *EVENT_LINES)).first()
    malformed_count = list(EVENT_LINES.values()).count(MALFORMED)
    assert (audit.blank_lines, audit.malformed_lines) == (1, malformed_count)
    assert (audit.object_lines, audit.resent_lines) == (
        len(EVENT_LINES) - malformed_count,
        0,
    )
