"""Validation and curation settings."""

from __future__ import annotations

import re
import zoneinfo
from collections.abc import Mapping
from dataclasses import dataclass, fields

from stridesieve.schemas import ACCELEROMETER, CONSENT_COLUMNS

ALIGNMENT_MODES = ("exact", "window")

_FIXED_OFFSET = re.compile(r"Z|UTC|(UTC)?[+-]((0\d|1[0-7])(:[0-5]\d)?|18(:00)?)")

# A deduplication key can be a column name, a JSON field name or event_ts (alias for event_epoch).
_KEY_COLUMNS = {
    "event_ts": "event_epoch",
    **{field.column: field.column for field in ACCELEROMETER.fields},
    **{field.json_name: field.column for field in ACCELEROMETER.fields},
}


@dataclass(frozen=True)
class Settings:
    """Settings for a single run, validated on construction before any data is read or written.

    Attributes:
        axis_min, axis_max: Inclusive bounds for each acceleration axis, in g.
        duplicate_keys: Columns used to deduplicate events. Streaming jobs and the incremental
            validated table always deduplicate by user and timestamp.
        enforce_consent: Whether events require the user's consent.
        consent_purpose: Consent type to check: ``research``, ``public`` or ``friends``.
        alignment: ``exact`` joins an event to readings with the same timestamp; ``window``
            joins it to the nearest reading within ``tolerance_seconds``.
        device_zone: Time zone for naive device timestamps, as an offset or a region ID such as
            ``Australia/Sydney``. The session time zone is never used.
        distance_min, distance_max: Valid distance range, applied when readings are validated.
    """

    axis_min: float = -5.0
    axis_max: float = 5.0
    duplicate_keys: tuple[str, ...] = ("user_email", "event_ts")
    enforce_consent: bool = True
    consent_purpose: str = "research"
    alignment: str = "exact"
    tolerance_seconds: int = 5
    device_zone: str = "+11:00"
    distance_min: int = 20
    distance_max: int = 200

    def __post_init__(self) -> None:
        if not self.axis_min <= self.axis_max:
            raise ValueError(
                f"axis limits {self.axis_min} and {self.axis_max} allow no value"
            )
        if self.distance_min > self.distance_max:
            raise ValueError("distance_min lies above distance_max")
        if not self.duplicate_keys or not set(self.duplicate_keys) <= set(_KEY_COLUMNS):
            raise ValueError(
                f"duplicate keys {self.duplicate_keys!r} must be some of {sorted(_KEY_COLUMNS)}"
            )
        if self.consent_purpose not in CONSENT_COLUMNS:
            raise ValueError(f"unknown consent purpose {self.consent_purpose!r}")
        if self.alignment not in ALIGNMENT_MODES:
            raise ValueError(
                f"unknown alignment mode {self.alignment!r}, not in {ALIGNMENT_MODES}"
            )
        if self.tolerance_seconds < 0:
            raise ValueError("tolerance_seconds is negative")
        zone = self.device_zone
        if not (
            _FIXED_OFFSET.fullmatch(zone) or zone in zoneinfo.available_timezones()
        ):
            raise ValueError(f"unknown device zone {zone!r}")

    @property
    def key_columns(self) -> list[str]:
        """Deduplication key columns, timestamp first because it resolves most sort comparisons."""
        return sorted({_KEY_COLUMNS[key] for key in self.duplicate_keys})

    @property
    def consent_column(self) -> str:
        return CONSENT_COLUMNS[self.consent_purpose]

    def require_event_keys(self) -> None:
        """Raise ValueError unless the deduplication keys include both user and timestamp."""
        if not {"user_email", "event_epoch"} <= set(self.key_columns):
            raise ValueError(
                "this job needs duplicate keys that include the user and the time"
            )


DEFAULTS = Settings()


def parse_job_arguments(args: Mapping[str, object]) -> tuple[str, str, Settings]:
    """Parse a mapping of job arguments into the input directory, output directory and settings."""
    args = {name: tuple(v) if isinstance(v, list) else v for name, v in args.items()}
    input_dir = args.pop("input_dir", None)
    output_dir = args.pop("output_dir", None)
    if not (input_dir and output_dir):
        raise ValueError("the job needs an input_dir and an output_dir")
    if unknown_keys := args.keys() - {field.name for field in fields(Settings)}:
        raise ValueError(f"unknown settings {sorted(unknown_keys)}")
    return input_dir, output_dir, Settings(**args)
