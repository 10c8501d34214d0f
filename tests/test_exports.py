"""Tests for data exports and pseudonymization. All secrets are dummy values."""

import hmac

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from stridesieve.functions.pseudonyms import hmac_sha256, pseudonymize
from stridesieve.plans.exports import export_by_purpose, export_masked
from stridesieve.queries.curation import CURATED_DATASET_SQL, curated_masked_export
from stridesieve.queries.inputs import read_phone_tables, read_sensor_tables
from stridesieve.session import SECRET_SETTING
from tests.compare import assert_results_equal, run_sql
from tests.frames import make_df


def compute_hmac(text, secret):
    return hmac.new(secret.encode(), text.encode(), "sha256").hexdigest()


@pytest.mark.parametrize("secret", ["short", "longer than one block " * 5])
def test_hmac_matches_stdlib(spark, secret):
    texts_df = make_df(spark, "text string", [("",), ("ann",), ("ß😀" * 100,)])
    for text, digest in texts_df.select(
        "text", hmac_sha256(col("text"), secret)
    ).collect():
        assert digest == compute_hmac(text, secret)


def test_pseudonyms_are_unique_keyed_and_never_contain_plaintext(spark):
    plaintext_df = make_df(
        spark, "text string", [(text,) for text in ["a", "A", " a", *"0123456789g"]]
    )
    pseudonym_cols = [
        pseudonymize(col("text"), "subject", secret) for secret in ("one", "two")
    ]
    rows = plaintext_df.select("text", *pseudonym_cols).collect()
    assert len({pseudonym for row in rows for pseudonym in row[1:]}) == 2 * len(rows)
    assert not any(row.text in pseudonym for row in rows for pseudonym in row[1:])
    with pytest.raises(ValueError):
        pseudonymize(col("text"), "subject", "")


def expected_id(kind, plaintext):
    digest = compute_hmac(f"{kind}:{plaintext}", "one")[:32]
    if plaintext and plaintext.lower() in digest:
        return "".join(chr(ord("g") + int(digit, 16)) for digit in digest)
    return digest


def test_masked_export_matches_pseudonymized_curated_table(spark, data_dir, tmp_path):
    export_masked(*read_sensor_tables(spark, data_dir), str(tmp_path), secret="one")
    expected = run_sql(
        data_dir,
        f"""SELECT email, serial_number, year(birth_day_date)::INT AS birth_year, event_ts, x, y, z,
                   distance_from_object
            FROM ({CURATED_DATASET_SQL})""",
    )
    for col_index, kind in enumerate(["subject", "device"]):
        ids = [
            expected_id(kind, plaintext)
            for plaintext in expected[col_index].to_pylist()
        ]
        expected = expected.set_column(
            col_index, f"{kind}_id", pa.array(ids, pa.string())
        )
    assert_results_equal(spark.read.parquet(str(tmp_path)), expected)


def test_export_without_secret_fails_before_writing(spark, empty_dir, tmp_path):
    with pytest.raises(ValueError, match="secret"):
        export_masked(*read_sensor_tables(spark, empty_dir), str(tmp_path), secret=None)
    assert not list(tmp_path.iterdir())


def test_pseudonyms_use_configured_secret_or_random_per_session_fallback(
    spark, small_dir
):
    def collect_ids(session, secret=None):
        export_df = curated_masked_export(session, small_dir, secret)
        return {row.subject_id for row in export_df.collect()}

    configured_session, default_session, other_session = (
        spark.newSession() for _ in range(3)
    )
    configured_session.conf.set(SECRET_SETTING, "one")
    configured_ids = collect_ids(configured_session)
    fallback_ids = collect_ids(default_session)
    assert configured_ids == collect_ids(
        default_session, "one"
    ) and fallback_ids == collect_ids(default_session)
    assert fallback_ids and not fallback_ids & (
        configured_ids | collect_ids(other_session)
    )


def test_export_is_partitioned_by_consent_purpose(spark, small_dir, tmp_path):
    export_by_purpose(*read_phone_tables(spark, small_dir), str(tmp_path))
    purposes = {
        path.name.partition("=")[2] for path in tmp_path.glob("consent_purpose=*")
    }
    assert purposes == {"research", "public", "friends"}
