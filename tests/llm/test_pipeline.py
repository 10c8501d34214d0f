"""End-to-end tests for the corpus pipeline. The toxic term used here is synthetic."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from stridesieve.sources.scratch import materialize
from tests.frames import make_arrow_table
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_row_counts,
    documents,
    generate_text,
)

CLEAN_ROWS = [
    (n, generate_text(n, 60), "aa", ["web", "web", "web", "news"][n % 4])
    for n in range(100)
]
TOXIC_ROWS = [
    (n, f"{generate_text(n, 60)} zorxhead", "aa", "web") for n in range(100, 120)
]
DUPLICATE_ROW = (200, CLEAN_ROWS[0][1].replace(" ", "\n "), "aa", "web")
NEAR_DUPLICATE_ROW = (201, f"{CLEAN_ROWS[1][1]} more", "aa", "web")
LABELS = [(n, int(n >= 100)) for n in range(40, 112)]


def write_tables(spark, data_dir, rows, labels):
    documents(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    pq.write_table(
        make_arrow_table("doc_id bigint, toxic int", labels),
        data_dir / "labels.parquet",
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory):
    """Run the stages in sequence and return the input DataFrame followed by each stage's output."""
    rows = [
        *CLEAN_ROWS,
        *TOXIC_ROWS,
        DUPLICATE_ROW,
        NEAR_DUPLICATE_ROW,
        *EDGE_CASE_ROWS,
    ]
    data_dir = write_tables(spark, tmp_path_factory.mktemp("corpus"), rows, LABELS)
    results = [spark.read.parquet(f"{data_dir}/documents.parquet")]
    for name, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], data_dir), name))
    return results


def test_each_filter_removes_only_expected_rows(outputs):
    ids = [Counter(row.doc_id for row in df.collect()) for df in outputs[:4]]
    assert ids[0] - ids[1] == Counter(range(100, 120))
    assert ids[1] - ids[2] == Counter([200, None, 9002, 9005])
    assert ids[2] - ids[3] == Counter([201, 9003])
    assert all(df.columns == outputs[0].columns for df in outputs[:-1])


def test_upsamples_small_source_and_encodes_all_mixed_rows(outputs):
    mixed_df, encoded_df = outputs[-2:]
    assert set(
        collect_row_counts(mixed_df.filter("source = 'news'"), "doc_id").values()
    ) == {3}
    assert collect_row_counts(encoded_df, "doc_id", "source") == collect_row_counts(
        mixed_df, "doc_id", "source"
    )
    assert encoded_df.filter("NOT round_trips OR n_tokens != size(ids)").isEmpty()


def test_token_offsets_span_each_text(outputs):
    mixed, encoded = (df.collect() for df in outputs[-2:])
    assert all(len(row.starts) == len(row.ends) == row.n_tokens for row in encoded)
    end_offsets = Counter((row.doc_id, [0, *row.ends][-1]) for row in encoded)
    assert end_offsets == Counter((row.doc_id, len(row.text or "")) for row in mixed)


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [])).count() == 0
    )
