"""Tests for encrypted customers and versioned events. All secrets and malformed lines are synthetic."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException

from stridesieve.plans.encrypted_customers import EncryptedCustomers
from stridesieve.plans.versioned_events import VersionedEvents
from stridesieve.queries.loading import feed_schema_versions
from stridesieve.queries.stages_sql import LANDING_CTES
from stridesieve.queries.upkeep import customers_encrypted_store
from stridesieve.sources import stored_table
from tests.compare import assert_results_equal, collect_sorted_rows, run_sql
from tests.frames import customers, make_df, get_parquet_mtimes, record, stopping_at


def test_encryption_round_trips_and_equal_emails_get_distinct_ciphertexts(
    spark, data_dir
):
    result = customers_encrypted_store(spark, data_dir).toArrow()
    assert_results_equal(
        result.drop_columns("sealed_email"), run_sql(data_dir, "FROM customers")
    )
    assert result["sealed_email"].is_null().equals(result["email"].is_null())
    assert len(result["sealed_email"].drop_null().unique()) == len(
        result["email"].drop_null()
    )


def test_retried_secret_rotation_leaves_no_plaintext_or_old_ciphertext(spark, tmp_path):
    table = EncryptedCustomers(spark, str(tmp_path))
    table.write(
        customers(spark, record("ann@example.org", customer_name="")), "first-secret"
    )
    old_ciphertext = bytes.fromhex(table.read("first-secret").first().sealed_email)
    with stopping_at(stored_table, "replace_partitions"):
        table.change_secret("first-secret", "second-secret")
    table.change_secret("first-secret", "second-secret")

    assert table.read("second-secret").first()[:3] == ("", "ann@example.org", None)
    stored_bytes = b"".join(
        file.read_bytes() for file in tmp_path.rglob("*") if file.is_file()
    )
    assert not any(
        value in stored_bytes for value in (old_ciphertext, b"example.org", b"-secret")
    )
    with pytest.raises(SparkRuntimeException):
        table.read("first-secret").collect()
    for invalid_call in (
        lambda: table.read(""),
        lambda: table.write(customers(spark), None),
    ):
        with pytest.raises(ValueError):
            invalid_call()


def test_ciphertext_copied_to_another_column_fails_to_decrypt(spark, tmp_path):
    table = EncryptedCustomers(spark, str(tmp_path))
    table.write(customers(spark, record("ann")), "secret")
    encrypted_df = table.table.read()
    table.table.commit(
        "tampering", encrypted_df.withColumn("phone", encrypted_df.email), [0]
    )
    with pytest.raises(SparkRuntimeException):
        table.read("secret").collect()


def test_versioned_events_match_loaded_events(spark, data_dir):
    columns = "file_name, user_email, event_epoch, x, y, z, event_ts"
    expected = run_sql(data_dir, f"{LANDING_CTES} SELECT {columns} FROM phone_events")
    assert_results_equal(
        feed_schema_versions(spark, data_dir).select(*expected.column_names), expected
    )


def test_load_appends_new_files_and_read_uses_latest_schema(spark, tmp_path):
    def make_lines_df(*lines):
        return make_df(spark, "file_name string, line_text string", lines)

    table = VersionedEvents(spark, str(tmp_path))
    initial_lines = [
        ("a", '{"timestamp": 1, "more": {"tags": []}}'),
        ("a", '{"charging": cut'),
    ]
    table.load(make_lines_df(*initial_lines))
    initial_mtimes = get_parquet_mtimes(tmp_path)
    table.load(
        make_lines_df(
            *initial_lines,
            ("b", '{"timestamp": 2, "appVersion": 1.10}'),
            ("c", '{"timestamp": 3, "t\\u0061gs": null}'),
            (
                "d",
                '{"timestamp": 4, "status": {"battery":7}, "charging": true, "tags": ["b","1"]}',
            ),
            (
                "d",
                '{"timestamp": 5, "status": {"battery": "7"}, "charging": 1, "tags": ["b", 1]}',
            ),
            (
                "d",
                '{"timestamp": 6, "status": [{"battery":7}], "charging":"true", "tags": [null]}',
            ),
            (
                "d",
                '{"timestamp": 7, "status": {"battery": 7.0}, "charging": false, "tags": []}',
            ),
        )
    )
    added_columns = ["app_version", "battery", "charging", "tags"]
    assert collect_sorted_rows(
        table.read().select("event_epoch", "schema_version", *added_columns)
    ) == [
        (None, 1, None, None, None, None),
        (1, 1, None, None, None, None),
        (2, 2, "1.10", None, None, None),
        (3, 3, None, None, None, None),
        (4, 3, None, 7, True, ["b", "1"]),
        (5, 3, None, None, None, None),
        (6, 3, None, None, None, None),
        (7, 3, None, None, False, []),
    ]
    assert initial_mtimes.items() < get_parquet_mtimes(tmp_path).items()
    assert all("tags" not in pq.read_schema(file).names for file in initial_mtimes)
    assert "app_version string" in (tmp_path / "schemas" / "2").read_text()
