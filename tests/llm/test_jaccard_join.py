import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from stridesieve.llm import jaccard_join as joining
from stridesieve.llm import tiles
from stridesieve.llm.jaccard_join import drop_near_duplicates, jaccard_join
from stridesieve.llm.joins import apply_dedup_decisions
from stridesieve.llm.lsh_forest import LshForest
from tests.frames import configured
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_row_counts,
    documents,
    id_order,
    generate_text,
    words,
)


def apply_random_edits(text, seed, edits):
    rng, tokens = random.Random(seed), text.split()
    for edit in range(edits):
        tokens[rng.randrange(len(tokens))] = f"edit{seed}-{edit}"
    return " ".join(tokens)


def make_sequential_text(start, stop):
    return " ".join(f"w{n}" for n in range(start, stop))


ROWS = [
    *EDGE_CASE_ROWS,
    *(
        (n, apply_random_edits(generate_text(1, 120), n, edits=n % 4))
        for n in range(120)
    ),
    *((200 + n, make_sequential_text(8 * n, 8 * n + 104)) for n in range(12)),
    *(
        (300 + n, f"{generate_text(2, 70)} {generate_text(300 + n, 25)}")
        for n in range(40)
    ),
    (400, make_sequential_text(1000, 1104)),
    (401, make_sequential_text(1000, 1084)),
    (402, make_sequential_text(1021, 1104)),
    (403, "two words"),
    (404, " two\nwords "),
    (405, apply_random_edits(EDGE_CASE_ROWS[5][1], 1, edits=100)),
]


def shingles(text):
    tokens = words(text)
    return frozenset(tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1)))


@pytest.fixture(scope="module")
def links():
    sets = [shingles(row[1]) for row in ROWS]
    overlaps = (
        (a, b, len(sets[a] & sets[b])) for a, b in combinations(range(len(sets)), 2)
    )
    similarities = (
        (a, b, n / (len(sets[a]) + len(sets[b]) - n)) for a, b, n in overlaps
    )
    return {(a, b): jaccard for a, b, jaccard in similarities if jaccard >= 0.8}


@pytest.fixture(scope="module")
def components(links):
    groups = [{i} for i in range(len(ROWS))]
    for a, b in links:
        merged = groups[a] | groups[b]
        for i in merged:
            groups[i] = merged
    return groups


@pytest.fixture(scope="module")
def join(spark):
    return jaccard_join(documents(spark, ROWS))


@pytest.fixture(scope="module")
def classes(spark, join):
    """Cluster with small blocks and auto-broadcast off to exercise the large-group code paths."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(tiles, "MAX_BLOCK_TEXTS", 16)
        with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            return join.classes()


def min_doc_id(group):
    return min((ROWS[i][0] for i in group), key=id_order)


def test_classes_and_link_counts_match_brute_force(classes, links, components):
    degrees = Counter(i for pair in links for i in pair)
    expected = Counter(
        (ROWS[i][0], min_doc_id(group), len(group), degrees[i])
        for i, group in enumerate(components)
    )
    assert (
        collect_row_counts(classes, "doc_id", "class_id", "class_size", "n_links")
        == expected
    )
    assert {(400, 400, 2, 1), (402, 402, 1, 0), (211, 200, 12, 1)} <= set(expected)


@pytest.mark.parametrize("count_links", [True, False])
def test_preclustering_large_groups_reduces_verification_without_changing_results(
    join, classes, monkeypatch, count_links
):
    assignments = []

    def assign_blocks_spy(*args, **kwargs):
        assignments.append(tiles.assign_blocks(*args, **kwargs))
        return assignments[-1]

    monkeypatch.setattr(joining, "CROWD", 40)
    monkeypatch.setattr(joining, "assign_blocks", assign_blocks_spy)
    monkeypatch.setattr(tiles, "MAX_BLOCK_TEXTS", 8)
    result_df = join.classes(count_links)
    assert collect_row_counts(result_df, *result_df.columns) == collect_row_counts(
        classes, *result_df.columns
    )
    n_preclustered = (
        assignments[-1].filter("NOT array_contains(partners, block)").count()
    )
    assert n_preclustered >= (30 if count_links else 45)


def test_pairs_lists_each_link_between_distinct_texts_once(join, classes, links):
    representatives = {row.copy_of for row in classes.collect()}
    expected = [
        (*sorted(ids), jaccard)
        for (a, b), jaccard in links.items()
        if jaccard < 1 and (ids := {ROWS[a][0], ROWS[b][0]}) <= representatives
    ]
    assert sorted(join.pairs().collect()) == sorted(expected)


def test_dedup_keeps_one_full_row_per_class(spark, classes, components):
    deduped_df = apply_dedup_decisions(
        documents(spark, ROWS), classes.withColumnRenamed("class_size", "group_size")
    )
    expected = Counter(
        (min_doc_id(group), "extra") for group in set(map(frozenset, components))
    )
    assert collect_row_counts(deduped_df, "doc_id", "set_id") == expected


def test_empty_input_returns_empty_output(spark):
    docs_df = documents(spark, [])
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns and deduped_df.count() == 0


def test_collision_rate_at_threshold_matches_predicted_recall():
    forest = LshForest(threshold=0.8, recall=0.9, trees=8)
    rng = np.random.default_rng(1)
    depths = np.array(forest.shorten({}, n_sets=0))
    unions = rng.integers(0, 2**64, (4000, 50), np.uint64)
    shifts = (forest.max_depth - depths) * forest.labels.digit_bits
    left, right = (
        forest.labels(sets) >> shifts for sets in (unions[:, :45], unions[:, 5:])
    )
    assert 0.9 <= forest.recall_at(depths) < 0.92
    assert (left == right).any(axis=1).mean() == pytest.approx(
        forest.recall_at(depths), abs=0.015
    )


def test_skewed_tree_keeps_max_depth_while_other_trees_preserve_recall():
    forest = LshForest(threshold=0.8, recall=0.9999, trees=32)
    baseline = forest.shorten({}, 1000)
    skewed = forest.shorten({(0, 7): 1e9, (1, 7): 3}, 1000)
    assert baseline[0] == skewed[1] == 6 and skewed[0] == forest.max_depth
    assert forest.recall_at(skewed) >= 0.9999


def test_rejects_unreachable_recall():
    with pytest.raises(ValueError):
        LshForest(threshold=0.3, recall=0.9999, trees=2)
