import hashlib
import json
import re
from collections import Counter, defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from stridesieve.llm.exact_dedup import HashIndex, drop_exact_duplicates, grow_directory
from stridesieve.llm.queries import EXACT_COPIES_SQL, exact_copies
from tests.compare import assert_results_equal
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_row_counts,
    documents,
    id_order,
    generate_text,
)

HOT_KEY_ROWS = [
    (100 + n, "the same\tthing" if n % 2 else "the  same thing") for n in range(400)
]
ROWS = [
    *EDGE_CASE_ROWS,
    *HOT_KEY_ROWS,
    *((n, generate_text(n % 70, 20)) for n in range(100)),
]


def reference_dedup_groups(rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    return Counter(
        (doc_id, ids[0], len(ids), rank == 0, hashlib.sha256(text.encode()).hexdigest())
        for text, group in groups.items()
        for ids in [sorted(group, key=id_order)]
        for rank, doc_id in enumerate(ids)
    )


@pytest.fixture(scope="module")
def index(spark, tmp_path_factory):
    """Build an index with 6-bit keys, which guarantees hash collisions among the 80 texts."""
    path = str(tmp_path_factory.mktemp("index") / "texts")
    return HashIndex.build(documents(spark, ROWS), path, page_bytes=12_000, key_bits=6)


def test_groups_match_reference_despite_hash_collisions(index):
    columns = ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    assert collect_row_counts(index.groups(), *columns) == reference_dedup_groups(ROWS)


def test_collisions_are_chained_and_hot_key_spans_multiple_pages(spark, index):
    entries_df = spark.read.parquet(f"{index.path}/pages")
    assert entries_df.agg(F.max("link")).first()[0] > 1
    assert (
        entries_df.filter("doc_key.id BETWEEN 100 AND 499")
        .select("page")
        .distinct()
        .count()
        >= 3
    )
    with open(f"{index.path}/directory.json") as file:
        layout = json.load(file)
    assert sum(bucket["slots"] for bucket in layout["buckets"]) == 1 << layout["depth"]


def test_directory_doubling_splits_only_overflowing_buckets():
    directory = grow_directory([1, 1, 1, 1, 3, 2, 9, 1], capacity=5)
    expected = [(0, 1)] * 4 + [(2, 2)] * 2 + [(6, 3), (7, 3)]
    assert [(bucket.prefix, bucket.depth) for bucket in directory] == expected
    assert len(grow_directory([1, 1, 1, 1], capacity=5)) == 1


def test_persisted_index_looks_up_new_documents(spark, index, no_broadcast):
    new_docs_df = documents(spark, [(1, "the\nsame thing"), (2, "another thing")])
    result_df = HashIndex(spark, index.path).find(new_docs_df)
    assert sorted(result_df.collect()) == [(1, True, 100), (2, False, None)]
    with pytest.raises(FileExistsError):
        HashIndex.build(new_docs_df, index.path)


def test_drop_exact_duplicates_keeps_one_full_row_per_group(spark):
    docs_df = documents(spark, ROWS)
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    expected = Counter(
        (row[0], "extra") for row in reference_dedup_groups(ROWS) if row[3]
    )
    assert collect_row_counts(deduped_df, "doc_id", "doc_key") == expected


def test_drop_exact_duplicates_handles_empty_input(spark):
    assert drop_exact_duplicates(documents(spark, [])).count() == 0


def test_query_matches_reference_sql(spark, small_dir):
    with duckdb.connect() as connection:
        connection.sql(f"CREATE VIEW documents AS FROM '{small_dir}/documents.parquet'")
        expected = connection.sql(EXACT_COPIES_SQL).to_arrow_table()
    assert_results_equal(exact_copies(spark, small_dir), expected)
