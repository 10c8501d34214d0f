import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stridesieve.llm.elias_fano import EliasFano
from stridesieve.llm.queries import END_ID, WORD_VOCABULARY, token_file_checksums
from stridesieve.llm.token_files import (
    Shard,
    read_manifest,
    read_token_files,
    write_token_files,
)
from stridesieve.llm.tokenizing import resolve_tokenizer_path
from tests.frames import configured
from tests.llm.corpora import EDGE_CASE_ROWS, documents, id_order, generate_text


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(resolve_tokenizer_path(WORD_VOCABULARY))


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 50), max_size=40),
    st.integers(1, 30),
)
def test_elias_fano_serialization_round_trip(values, repeats):
    values = sorted(values * repeats)
    data = EliasFano.encode(np.array(values, np.uint64)).to_bytes()
    sequence, end = EliasFano.from_bytes(b"pad" + data, 3)
    assert sequence.select(np.arange(len(values))[::-1]).tolist() == values[::-1]
    assert end == 3 + len(data)


def test_elias_fano_overhead_is_about_two_bits_per_offset():
    offsets = np.cumsum(np.random.default_rng(1).geometric(1 / 1000, 100_000))
    sequence = EliasFano.encode(offsets)
    assert 8 * len(sequence.to_bytes()) / len(offsets) < np.log2(1000) + 2.2
    assert np.array_equal(sequence.select(np.arange(len(offsets))), offsets)


def test_elias_fano_rejects_decreasing_values_and_out_of_range_indices():
    with pytest.raises(ValueError):
        EliasFano.encode([2, 1])
    with pytest.raises(IndexError):
        EliasFano.encode([1, 2]).select([2])


@pytest.mark.parametrize("end_id", [END_ID, 70_000])
def test_edge_case_rows_round_trip_in_id_order_across_shards(
    spark, tokenizer, tmp_path, end_id
):
    rows = [
        *EDGE_CASE_ROWS,
        *((n * 7 % 300, generate_text(n, n % 9)) for n in range(300)),
    ]
    path = str(tmp_path)
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_token_files(documents(spark, rows), path, tokenizer, end_id)
    (tmp_path / "shards" / "000000-0000-lost.bin").write_text(
        "made up: left by a lost attempt"
    )

    stored = sorted(read_token_files(spark, path).collect(), key=lambda row: row.start)
    expected = [(row[0], *tokenizer.encode(row[1] or "").ids, end_id) for row in rows]
    assert Counter((row.doc_id, *row.ids) for row in stored) == Counter(expected)
    assert [row.doc_id for row in stored] == sorted(
        (row[0] for row in rows), key=id_order
    )
    assert [row.start for row in stored] == [
        0,
        *accumulate(row.n_tokens for row in stored),
    ][:-1]

    shards = read_manifest(spark, path).orderBy("start").collect()
    assert len(shards) > 1
    assert Shard(f"{path}/shards/{shards[0].name}")[5].tolist() == stored[5].ids


def test_task_rolls_over_to_new_shard_at_token_limit(spark, tokenizer, tmp_path):
    docs_df = documents(spark, [(n, "a " * 600_000) for n in range(3)])
    with configured(spark, {"spark.sql.shuffle.partitions": "1"}):
        write_token_files(
            docs_df, str(tmp_path), tokenizer, END_ID, shard_tokens=1_000_000
        )
    manifest_df = read_manifest(spark, str(tmp_path)).select("start", "n_documents")
    assert sorted(manifest_df.collect()) == [(0, 2), (1_200_002, 1)]


def test_empty_input_writes_no_shards_and_overwrite_is_rejected(
    spark, tokenizer, tmp_path
):
    write_token_files(documents(spark, []), str(tmp_path), tokenizer, END_ID)
    assert read_token_files(spark, str(tmp_path)).count() == 0
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, []), str(tmp_path), tokenizer, END_ID)


def test_query_returns_offset_and_checksum_per_document(spark, tokenizer, small_dir):
    expected, offset = [], 0
    for row in (
        pq.read_table(f"{small_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    ):
        ids = np.array([*tokenizer.encode(row["text"] or "").ids, END_ID], "<u4")
        expected.append((row["doc_id"], offset, len(ids), zlib.crc32(ids.tobytes())))
        offset += len(ids)
    assert sorted(token_file_checksums(spark, small_dir).collect()) == expected
