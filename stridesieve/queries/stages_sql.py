"""Common table expressions (CTEs) shared by the DuckDB queries in this package.

These reference definitions of each stage favor clarity over scalability. Timestamps are in UTC.
"""

from stridesieve.schemas import FEEDS

CUSTOMER_COLUMNS = """
    customer_name, email, phone, birth_day, serial_number, registration_date, last_update_date,
    share_with_research_as_of_date, share_with_public_as_of_date, share_with_friends_as_of_date"""

RECORD_PRECEDENCE = (
    "last_update_date DESC NULLS LAST, update_id DESC NULLS LAST, "
    + ", ".join(
        f"{column.strip()} NULLS FIRST" for column in CUSTOMER_COLUMNS.split(",")
    )
)

_CURATION_CTES = r"""
phone_events AS (
    SELECT *, make_timestamp(event_epoch * 1000000) AS event_ts,
           x BETWEEN -5 AND 5 AND y BETWEEN -5 AND 5 AND z BETWEEN -5 AND 5 AS in_range,
           x IS NULL OR y IS NULL OR z IS NULL AS lacks_axis
    FROM raw_accelerometer),
people AS (
    SELECT *, share_with_research_as_of_date AS consent,
           CASE WHEN regexp_matches(trim(birth_day, ' '), '^\d{4}-\d\d-\d\d($|[ T])')
                     AND trim(birth_day, ' ') NOT LIKE '0000%'
                THEN try_cast(left(trim(birth_day, ' '), 10) AS DATE) END AS birth_day_date
    FROM raw_customers),
reading_parts AS (
    SELECT *, regexp_extract(trim(sensor_reading_time, ' '),
        '^(\d{4}-\d\d-\d\d[T ](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?)'
        || '(Z|[+-](?:(?:0\d|1[0-7]):[0-5]\d|18:00)|)$', ['clock', 'suffix']) AS part
    FROM raw_step_trainer),
readings AS (
    SELECT *, try_cast(part.clock AS TIMESTAMP) - to_minutes(CASE part.suffix
                  WHEN '' THEN 660 WHEN 'Z' THEN 0
                  ELSE if(part.suffix[1] = '-', -1, 1)
                       * (part.suffix[2:3]::INT * 60 + part.suffix[5:6]::INT) END) AS sensor_ts
    FROM reading_parts),
clean_readings AS (
    SELECT serial_number, sensor_ts, min(distance_from_object) AS distance_from_object
    FROM readings
    WHERE serial_number IS NOT NULL AND sensor_ts IS NOT NULL
      AND distance_from_object BETWEEN 20 AND 200
    GROUP BY ALL),
earliest AS (SELECT email, min(consent) AS consent FROM people GROUP BY email),
links AS (
    SELECT DISTINCT email, serial_number FROM people
    WHERE email IS NOT NULL AND serial_number IS NOT NULL),
unique_events AS (
    SELECT user_email, event_epoch, x, y, z, event_ts FROM phone_events WHERE in_range
    QUALIFY row_number() OVER (PARTITION BY user_email, event_epoch ORDER BY x, y, z) = 1),
validated AS (
    SELECT e.* FROM unique_events e JOIN people ON email = user_email AND consent <= event_epoch),
valid_events AS (SELECT DISTINCT *, sqrt(x * x + y * y + z * z) AS magnitude FROM validated),
owned_readings AS (
    SELECT email, customer_name, birth_day_date, serial_number, sensor_ts, distance_from_object
    FROM people JOIN readings USING (serial_number)),
curated AS (
    SELECT email, customer_name, birth_day_date, serial_number, event_ts, x, y, z,
           distance_from_object
    FROM validated JOIN owned_readings ON email = user_email AND sensor_ts = event_ts),
run_counts AS (
    UNPIVOT (SELECT (SELECT count(*) FROM people) AS customers,
                    (SELECT count(*) FROM phone_events) AS accelerometer_raw,
                    (SELECT count(*) FROM validated) AS accelerometer_validated,
                    (SELECT count(*) FROM curated) AS curated,
                    (SELECT count(*) FROM phone_events) - (SELECT count(*) FROM validated)
                        AS accelerometer_dropped)
    ON COLUMNS(*) INTO NAME metric VALUE row_count)"""

TABLE_CTES = f"""
WITH RECURSIVE
raw_customers AS (FROM customers),
raw_accelerometer AS (FROM accelerometer),
raw_step_trainer AS (FROM step_trainer),
{_CURATION_CTES},
points AS (
    SELECT email, serial_number, event_ts, x, y, z, sqrt(x * x + y * y + z * z) AS magnitude,
           min(distance_from_object) AS distance
    FROM curated WHERE distance_from_object BETWEEN 20 AND 200 GROUP BY ALL),
verdicts AS (
    SELECT user_email, event_epoch, x, y, z, CASE
        WHEN lacks_axis THEN 'null_axis'
        WHEN NOT in_range THEN 'out_of_range'
        WHEN row_number() OVER (PARTITION BY in_range, user_email, event_epoch ORDER BY x, y, z) > 1
            THEN 'duplicate'
        WHEN consent IS NULL THEN 'no_consent'
        WHEN event_epoch IS NULL THEN 'unclassified'
        WHEN event_epoch < consent THEN 'pre_consent'
        ELSE 'kept' END AS verdict
    FROM phone_events LEFT JOIN earliest ON email = user_email),
on_time_events AS (
    SELECT * FROM phone_events LEFT JOIN earliest ON email = user_email
    WHERE received_epoch - event_epoch BETWEEN 0 AND 86399),
admitted_events AS (SELECT * FROM on_time_events WHERE in_range AND consent <= event_epoch),
records AS (
    SELECT * FROM (FROM customers UNION ALL BY NAME FROM customer_updates) WHERE email IS NOT NULL),
current_records AS (
    SELECT * FROM records
    QUALIFY row_number() OVER (PARTITION BY email ORDER BY {RECORD_PRECEDENCE}) = 1),
dated_records AS (
    SELECT email, serial_number,
           make_timestamp(share_with_research_as_of_date * 1000000) AS consent_ts,
           make_timestamp(last_update_date * 1000000) AS valid_from
    FROM records WHERE last_update_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY email, last_update_date ORDER BY {RECORD_PRECEDENCE}) = 1),
opening_records AS (
    SELECT * FROM dated_records WINDOW w AS (PARTITION BY email ORDER BY valid_from)
    QUALIFY row_number() OVER w = 1
         OR serial_number IS DISTINCT FROM lag(serial_number) OVER w
         OR consent_ts IS DISTINCT FROM lag(consent_ts) OVER w),
history AS (
    SELECT email, (row_number() OVER w)::INT AS version_no, serial_number, consent_ts, valid_from,
           lead(valid_from) OVER w AS valid_to
    FROM opening_records WINDOW w AS (PARTITION BY email ORDER BY valid_from))
"""

_JSON_EXTRACT_BY_TYPE = {
    "string": "doc ->> '$.{0}'",
    "double": "if(json_type(doc, '$.{0}') IN ('DOUBLE', 'BIGINT', 'UBIGINT'), "
    "try_cast(doc ->> '$.{0}' AS DOUBLE), NULL)",
    "bigint": "if(json_type(doc, '$.{0}') LIKE '%BIGINT', "
    "try_cast(doc ->> '$.{0}' AS BIGINT), NULL)",
    "int": "if(json_type(doc, '$.{0}') LIKE '%BIGINT', try_cast(doc ->> '$.{0}' AS INT), NULL)",
}

_TYPED_FEED_CTES = ",\n".join(
    f"raw_{feed.name} AS (SELECT line_id, feed, file_name, line_text, doc, "
    + ", ".join(
        f"({_JSON_EXTRACT_BY_TYPE[f.type].format(f.json_name)}) AS {f.column}"
        for f in feed.fields
    )
    + f" FROM json_lines WHERE feed = '{feed.name}' AND NOT is_blank)"
    for feed in FEEDS
)

LANDING_CTES = f"""
WITH json_lines AS (
    SELECT *, trim(line_text, ' ' || chr(9)) = '' AS is_blank,
           CASE WHEN json_valid(line_text) AND ltrim(line_text, ' ' || chr(9)) LIKE '{{%'
                THEN line_text END AS doc
    FROM landing_lines),
{_TYPED_FEED_CTES},
{_CURATION_CTES}
"""
