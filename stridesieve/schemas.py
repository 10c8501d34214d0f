"""Schema definitions for the three JSON Lines feeds and the typed tables."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Field:
    """Mapping of a source JSON field to its target column and Spark type."""

    json_name: str
    column: str
    type: str
    required: bool = False


@dataclass(frozen=True)
class Feed:
    """Schema of a feed. Missing required fields are reported, but not rejected by the loader."""

    name: str
    fields: tuple[Field, ...]

    @property
    def columns(self) -> list[str]:
        return [field.column for field in self.fields]

    @property
    def required_columns(self) -> list[str]:
        return [field.column for field in self.fields if field.required]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.column} {field.type}" for field in self.fields)


# Source schemas of the three feeds: JSON field names, types and which fields are required.
CUSTOMERS = Feed(
    "customers",
    (
        Field("customerName", "customer_name", "string", required=True),
        Field("email", "email", "string", required=True),
        Field("phone", "phone", "string"),
        Field("birthDay", "birth_day", "string"),
        Field("serialNumber", "serial_number", "string", required=True),
        Field("registrationDate", "registration_date", "bigint", required=True),
        Field("lastUpdateDate", "last_update_date", "bigint", required=True),
        Field("shareWithResearchAsOfDate", "share_with_research_as_of_date", "bigint"),
        Field("shareWithPublicAsOfDate", "share_with_public_as_of_date", "bigint"),
        Field("shareWithFriendsAsOfDate", "share_with_friends_as_of_date", "bigint"),
    ),
)
ACCELEROMETER = Feed(
    "accelerometer",
    (
        Field("user", "user_email", "string", required=True),
        Field("timestamp", "event_epoch", "bigint", required=True),
        Field("x", "x", "double"),
        Field("y", "y", "double"),
        Field("z", "z", "double"),
    ),
)
STEP_TRAINER = Feed(
    "step_trainer",
    (
        Field("sensorReadingTime", "sensor_reading_time", "string", required=True),
        Field("serialNumber", "serial_number", "string", required=True),
        Field("distanceFromObject", "distance_from_object", "int"),
    ),
)
FEEDS = (CUSTOMERS, ACCELEROMETER, STEP_TRAINER)

# Maps each consent purpose to the customer column that holds its consent timestamp.
CONSENT_COLUMNS = {
    "research": "share_with_research_as_of_date",
    "public": "share_with_public_as_of_date",
    "friends": "share_with_friends_as_of_date",
}

AXES = ("x", "y", "z")
DISTANCE = "distance_from_object"

TABLE_SCHEMAS = {
    "customers": CUSTOMERS.ddl,
    "accelerometer": f"{ACCELEROMETER.ddl}, received_epoch bigint",
    "step_trainer": f"{STEP_TRAINER.ddl}, received_epoch bigint",
    "customer_updates": f"update_id bigint, {CUSTOMERS.ddl}, received_epoch bigint",
    "landing_lines": "line_id bigint, feed string, file_name string, line_text string",
    "activity_labels": (
        "label_id bigint, user_email string, start_epoch bigint, end_epoch bigint, activity string"
    ),
}

CURATED_SCHEMA = (
    "email string, customer_name string, birth_day_date date, serial_number string, "
    "event_ts timestamp, x double, y double, z double, distance_from_object int"
)

# Schemas of the batch job's output tables.
OUTPUT_SCHEMAS = {
    "customers_parsed": (
        f"{CUSTOMERS.ddl}, birth_day_date date, registration_ts timestamp, "
        "last_update_ts timestamp, consent_ts timestamp"
    ),
    "accelerometer_validated": f"{ACCELEROMETER.ddl}, event_ts timestamp",
    "validation_summary": "metric string, row_count bigint",
    "curated": CURATED_SCHEMA,
}
