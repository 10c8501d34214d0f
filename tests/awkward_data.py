"""Generate small test tables with a high rate of edge cases.

Activity bouts cross hour, day, month and daylight saving boundaries. The data is skewed towards
one account and one duplicate group, and has colliding, duplicate and null keys. All data,
including the deliberately malformed lines, is synthetic.
"""

from __future__ import annotations

import json
import random
from pathlib import Path

import pyarrow.parquet as pq

from stridesieve.schemas import FEEDS, TABLE_SCHEMAS
from tests.frames import NAN, make_arrow_table, format_device_time

DAY = 86_400

# Midnight UTC on 2025-03-01, 2025-10-01 and 2026-01-01, and the end of DST in Sydney in 2025.
BOUNDARY_EPOCHS = [1_740_787_200, 1_759_276_800, 1_767_225_600, 1_743_868_800]

EMAILS = [
    "hot@x.test",
    "Hot@x.test",
    " pad@x.test",
    "",
    "ß@x.test",
    "😀@x.test",
    "～@x.test",
    "42",
]
EMAILS += [f"user{n}@x.test" for n in range(14)]
SERIALS = [f"S{n}" for n in range(17)] + ["", "000000000000"]
FILE_NAMES = ["a.json", "b c+d%20.json", "_é=[1].json"]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    customers = [
        _make_customer(rng, email, SERIALS[n % len(SERIALS)])
        for n, email in enumerate(EMAILS)
    ]
    customers[0]["share_with_research_as_of_date"] = 0
    events, readings, labels = _make_sensor_data(rng, customers)
    for _ in range(9):
        customers.append(
            _make_customer(
                rng, rng.choice(EMAILS + [None]), rng.choice(SERIALS + [None])
            )
        )
    customers += rng.choices(customers, k=3)
    for email, serial in (("bare@x.test", None), ("mute@x.test", "MUTE")):
        customers.append(
            _make_customer(rng, email, serial) | {"share_with_research_as_of_date": 0}
        )
        events.append(_make_event(rng, email, BOUNDARY_EPOCHS[0], (0.0, 0.0, 1.0)))
    tables = {"customers": customers, "accelerometer": events, "step_trainer": readings}
    return tables | {
        "customer_updates": _make_customer_updates(rng),
        "activity_labels": labels,
        "landing_lines": _make_landing_lines(rng, tables),
    }


def write_tables(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(TABLE_SCHEMAS[name], rows), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def _maybe_edge_case(rng: random.Random, default, *edge_cases, chance: float = 0.05):
    return rng.choice(edge_cases) if rng.random() < chance else default


def _random_epoch(rng: random.Random) -> int:
    return (
        rng.choice(BOUNDARY_EPOCHS)
        + rng.choice([0, 0, 3600, -7200, DAY])
        + rng.randint(-40, 10)
    )


def _random_arrival_epoch(rng: random.Random, epoch: int) -> int:
    edge_case_delays = (-1, 0, 3599, 3600, DAY - 1, DAY, 7 * DAY, 100 * DAY)
    return epoch + _maybe_edge_case(rng, 3, *edge_case_delays, chance=0.25)


def _make_customer(rng: random.Random, email, serial) -> dict:
    birthdays = ["1990-05-06", " 2001-02-03T04 ", "1990-02-30", "1990-05-06x"]
    birthdays += ["1850-01-01", "2071-03-09"]
    return {
        "customer_name": rng.choice(["Ann", 'B "Bo"', None]),
        "email": email,
        "phone": rng.choice(["+999", None]),
        "birth_day": _maybe_edge_case(
            rng, "1975-12-31 00:00:00", *birthdays, None, chance=0.6
        ),
        "serial_number": serial,
        "registration_date": _maybe_edge_case(rng, 1_700_000_000, None),
        "last_update_date": _maybe_edge_case(
            rng, _random_epoch(rng), BOUNDARY_EPOCHS[0], None, chance=0.3
        ),
        "share_with_research_as_of_date": _maybe_edge_case(
            rng, 0, _random_epoch(rng), None, chance=0.5
        ),
        "share_with_public_as_of_date": rng.choice([_random_epoch(rng), None]),
        "share_with_friends_as_of_date": rng.choice([_random_epoch(rng), None]),
    }


def _make_event(rng: random.Random, email, epoch: int, axes) -> dict:
    row = {
        "user_email": email,
        "event_epoch": epoch,
        "received_epoch": _random_arrival_epoch(rng, epoch),
    }
    return row | dict(zip("xyz", axes))


def _make_reading(
    rng: random.Random, serial, epoch: int, offset_minutes: int, distance: int
) -> dict:
    timestamp_variants = [
        format_device_time(epoch + 0.5, offset_minutes),
        format_device_time(epoch - 0.25, offset_minutes),
        f" {format_device_time(epoch, offset_minutes).replace('T', ' ')}.000 ",
        f"{format_device_time(epoch, 0)}Z",
        f"{format_device_time(epoch, -210)}-03:30",
        "2025-02-30T00:00:00",
        "2025-03-01",
        None,
    ]
    return {
        "sensor_reading_time": _maybe_edge_case(
            rng,
            format_device_time(epoch, offset_minutes),
            *timestamp_variants,
            chance=0.15,
        ),
        "serial_number": _maybe_edge_case(
            rng, serial, None, f"{serial} ".lower(), chance=0.02
        ),
        "distance_from_object": _maybe_edge_case(
            rng, distance, None, 19, 20, 200, 201, chance=0.12
        ),
        "received_epoch": _random_arrival_epoch(rng, epoch),
    }


def _make_sensor_data(
    rng: random.Random, customers: list[dict]
) -> tuple[list[dict], list[dict], list[dict]]:
    events, readings, labels = [], [], []
    user_devices = [
        (customer["email"], customer["serial_number"]) for customer in customers
    ]
    user_devices += [
        (rng.choice(EMAILS + ["PAD@x.test"]), f"LOST{n % 5}") for n in range(9)
    ]
    for email, serial in user_devices + user_devices[:1] * 14:
        epoch = start = _random_epoch(rng)
        clock_errors = ((2, 660), (-5, 660), (0, 600), (0, -720))
        clock_skew, offset_minutes = _maybe_edge_case(
            rng, (0, 660), *clock_errors, chance=0.3
        )
        axes = (0.0, 0.0, 1.0)
        stuck_probability = rng.choice([0.0, 0.0, 0.9])
        for _ in range(rng.choice([3, 60, 90])):
            epoch += _maybe_edge_case(
                rng, 1, 2, 3, 10, 11, 59, 60, 299, 300, 3600, chance=0.08
            )
            if rng.random() >= stuck_probability:
                axes = tuple(rng.randint(-900, 900) / 1000 for _ in "xyz")
            for _ in range(_maybe_edge_case(rng, 1, 0, 2, 3, chance=0.15)):
                edge_cases = (None, NAN, 5.0, -5.0, 5.01, -0.0, 2.0, -999.0)
                reported_axes = [
                    _maybe_edge_case(rng, axis, *edge_cases, chance=0.03)
                    for axis in axes
                ]
                event = _make_event(rng, email, epoch, reported_axes)
                null_key_override = _maybe_edge_case(
                    rng, {}, {"user_email": None}, {"event_epoch": None}
                )
                events.append(event | null_key_override)
            distance = int(70 + 30 * sum(a * a for a in axes) ** 0.5) + rng.randint(
                -4, 4
            )
            for _ in range(_maybe_edge_case(rng, 1, 0, 0, 2, chance=0.2)):
                readings.append(
                    _make_reading(
                        rng, serial, epoch + clock_skew, offset_minutes, distance
                    )
                )
        for _ in range(3):
            bounds = (start + rng.randint(0, 30), start + rng.randint(20, 90))
            edge_case_bounds = (
                (-(2**63), 2**63 - 1),
                (None, epoch),
                (start, epoch + 400 * DAY),
            )
            label_start, label_end = _maybe_edge_case(
                rng, bounds, *edge_case_bounds, chance=0.2
            )
            interval = {
                "user_email": email,
                "start_epoch": label_start,
                "end_epoch": label_end,
            }
            activity = rng.choice(["still", "walking", None])
            labels.append(interval | {"label_id": len(labels), "activity": activity})

    hot_epoch = BOUNDARY_EPOCHS[0] + 5
    for _ in range(900):
        events.append(
            _make_event(rng, EMAILS[0], hot_epoch, (rng.randint(0, 9) / 10, 0.0, 1.0))
        )
    for _ in range(300):
        events.append(
            _make_event(rng, None, hot_epoch, (0.1, 0.0, 1.0)) | {"event_epoch": None}
        )
    readings += [_make_reading(rng, SERIALS[0], hot_epoch, 660, 99) for _ in range(900)]
    return events, readings, labels


def _make_customer_updates(rng: random.Random) -> list[dict]:
    updates = []
    for _ in range(150):
        email = _maybe_edge_case(
            rng, rng.choice(EMAILS + ["new@x.test", None]), EMAILS[0], chance=0.4
        )
        registered_serial = (
            SERIALS[EMAILS.index(email) % len(SERIALS)] if email in EMAILS else None
        )
        serial = _maybe_edge_case(
            rng, registered_serial, None, rng.choice(SERIALS), chance=0.1
        )
        updates.append(_make_customer(rng, email, serial))
    chained_emails = [f"link{n}@x.test" for n in rng.sample(range(40), 40)]
    for n, email in enumerate(chained_emails):
        updates += [_make_customer(rng, email, f"C{n + step}") for step in (0, 1)]
    rng.shuffle(updates)
    return [
        update | {"update_id": n - 9, "received_epoch": _random_epoch(rng)}
        for n, update in enumerate(updates)
    ]


def _make_landing_lines(
    rng: random.Random, tables: dict[str, list[dict]]
) -> list[dict]:
    lines = []
    for feed in FEEDS:
        for row in tables[feed.name]:
            fields = {field.json_name: row[field.column] for field in feed.fields}
            wrong_type_values = ["7", "NaN", 7.5, True, [1], 2**33]
            corrupt_field = {
                rng.choice(feed.fields).json_name: rng.choice(wrong_type_values)
            }
            text = json.dumps(
                fields
                | _maybe_edge_case(rng, {}, corrupt_field, {"X": {"x": 1}}, chance=0.1)
            )
            malformed_lines = [
                "",
                " \t",
                text[:-1],
                text + text,
                f"[{text}]",
                "null",
                "{}",
                "gateway busy",
            ]
            file_name = f"{feed.name}{rng.choice(FILE_NAMES)}"
            text = _maybe_edge_case(rng, text, *malformed_lines)
            lines.append({"feed": feed.name, "file_name": file_name, "line_text": text})
    rng.shuffle(lines)
    return [line | {"line_id": n} for n, line in enumerate(lines)]
