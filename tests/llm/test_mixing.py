from collections import Counter

import pytest
from pyspark.sql.functions import col, when

from stridesieve.llm import mixing
from stridesieve.llm.mixing import assign_cyclic_weights, mix_sources
from tests.frames import make_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_row_counts,
    documents,
    generate_text,
    words,
)

SOURCES = ["hot"] * 12 + ["Zulu", "alpha", "alpha", "é", None, None, None]
ROWS = [
    (n, generate_text(n, 5 + n % 40), "aa", SOURCES[n % len(SOURCES)])
    for n in range(950)
]


@pytest.fixture(scope="module")
def report(spark):
    docs_df = documents(spark, ROWS)
    return (
        mix_sources(docs_df, assign_cyclic_weights(docs_df, (1, 2, 3)))
        .report()
        .collect()
    )


def test_assigns_weights_cyclically_in_code_point_order_with_nulls_last(report):
    sizes = Counter()
    for _, text, _, source in ROWS:
        sizes[source] += len(words(text))
    weights = {"Zulu": 1, "alpha": 2, "hot": 3, "é": 1, None: 2}
    assert {row.source: row.source_size for row in report} == sizes
    expected = {
        source: sizes.total() * weight / 9 for source, weight in weights.items()
    }
    assert {row.source: row.target for row in report} == pytest.approx(expected)


def test_fills_target_with_full_epochs_then_documents_in_key_order(spark, report):
    key = mixing._exponential_key(mixing.prose_quality(), seed=0)
    keys = dict(documents(spark, ROWS).select("doc_id", key).collect())
    for source in set(SOURCES):
        rows = sorted(
            (row for row in report if row.source == source),
            key=lambda r: keys[r.doc_id],
        )
        epochs, remaining_budget = divmod(rows[0].target, rows[0].source_size)
        for row in rows:
            assert row.copies == epochs + (row.size / 2 <= remaining_budget)
            remaining_budget -= row.size
        assert abs(sum(row.taken for row in rows) - rows[0].target) <= 22


def test_sampling_is_independent_of_partitioning_and_broadcast(
    spark, report, no_broadcast
):
    docs_df = documents(spark, ROWS[::-1]).repartition(5)
    assert Counter(
        mix_sources(docs_df, assign_cyclic_weights(docs_df, (1, 2, 3)))
        .report()
        .collect()
    ) == (Counter(report))


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    sizes = {"a": 10, "b": 100, "c": 890, "unweighted": 50}
    docs_df = documents(
        spark, [(n, "w " * n, "aa", source) for source, n in sizes.items()]
    )
    weights_df = make_df(
        spark, "source string, weight double", [("a", 2.0), ("b", 1.0), ("c", 1.0)]
    )
    targets_df = mix_sources(docs_df, weights_df).report().select("source", "target")
    assert dict(targets_df.collect()) == pytest.approx(
        {"a": 30, "b": 300, "c": 720, "unweighted": 0}
    )


def test_higher_quality_documents_are_sampled_more_often(spark):
    docs_df = documents(spark, [(n, "word", "aa", "web") for n in range(4000)])
    weights_df = make_df(spark, "source string, weight double", [("web", 1.0)])
    quality = when(col("doc_id") < 2000, 4.0).otherwise(1.0)
    sampled = (
        mix_sources(docs_df, weights_df, budget=400, quality=quality)
        .documents()
        .collect()
    )
    assert len(sampled) == 400
    assert 0.72 < sum(row.doc_id < 2000 for row in sampled) / 400 < 0.86


def test_mixed_corpus_matches_report_for_edge_case_rows(spark):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    mix = mix_sources(docs_df, assign_cyclic_weights(docs_df, (1, 2, 3)))
    report = mix.report().collect()
    expected = Counter()
    sizes = Counter((doc_id, len(words(text))) for doc_id, text, *_ in EDGE_CASE_ROWS)
    assert Counter((row.doc_id, row.size) for row in report) == sizes
    for row in report:
        assert 0 <= row.copies <= 3 and row.taken == row.copies * row.size
        expected[row.doc_id, row.source, "extra"] += row.copies
    assert mix.documents().columns == docs_df.columns
    assert (
        collect_row_counts(mix.documents(), "doc_id", "source", "copies") == +expected
    )


def test_empty_input_returns_empty_mix(spark):
    docs_df = documents(spark, [])
    mix = mix_sources(docs_df, assign_cyclic_weights(docs_df, (1,)))
    assert mix.report().count() == mix.documents().count() == 0
