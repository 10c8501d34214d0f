"""Tests for the built-in queries on input where some Spark tasks get only null or empty texts."""

import hashlib

import pyarrow.parquet as pq
import pytest

from stridesieve.llm import queries
from tests.frames import make_arrow_table
from tests.llm.corpora import DOCUMENT_SCHEMA

ROWS = [
    (1, None, "aa", None),
    (2, "", None, "web"),
    (3, "", "aa"),
    (None, " "),
    (5, "one", "aa"),
]
LABELS = [(1, 0), (2, 0), (3, 1), (5, 1), (None, None)]


@pytest.fixture(scope="module")
def blank_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("blank")
    pq.write_table(
        make_arrow_table(DOCUMENT_SCHEMA, ROWS), data_dir / "documents.parquet"
    )
    pq.write_table(
        make_arrow_table("doc_id bigint, toxic int", LABELS),
        data_dir / "labels.parquet",
    )
    return str(data_dir)


@pytest.mark.parametrize(
    "query",
    [
        queries.personal_data_surrogates,
        queries.source_mix,
        queries.byte_bpe_round_trip,
        queries.toxicity_scores,
        queries.token_file_checksums,
        queries.predicted_languages,
        queries.language_model_scores,
        queries.near_copies,
        queries.exact_copies,
    ],
)
def test_returns_one_result_per_input_row(spark, blank_dir, query):
    doc_ids = [row.doc_id for row in query(spark, blank_dir).collect()]
    assert sorted(doc_ids, key=str) == [1, 2, 3, 5, None]


def test_bpe_round_trip_returns_offsets_digest(spark, blank_dir):
    result_df = queries.byte_bpe_round_trip(spark, blank_dir).select(
        "doc_id", "offsets_sha256"
    )
    digests = dict(result_df.collect())
    assert digests[5] == hashlib.sha256(b"0;3").hexdigest()
    assert digests[1] == digests[2] == hashlib.sha256(b";").hexdigest()
