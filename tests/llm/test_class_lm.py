import math
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from stridesieve.llm import exchange
from stridesieve.llm.class_lm import (
    SMOOTHING_PSEUDOCOUNT,
    score_texts,
    train_class_model,
)
from tests.llm.corpora import EDGE_CASE_ROWS, documents, id_order, words
from tests.frames import get_parquet_mtimes

PARTS_OF_SPEECH = [[f"{pos}{n}" for n in range(8)] for pos in ("det", "noun", "verb")]


def generate_sentences(seed, order=(0, 1, 2)):
    rng = random.Random(seed)
    return " ".join(rng.choice(PARTS_OF_SPEECH[pos]) for pos in order * 6)


GRAMMATICAL_ROWS = [(n, generate_sentences(n)) for n in range(200)]
ROWS = [*GRAMMATICAL_ROWS, *EDGE_CASE_ROWS]


def tokens(text):
    return words((text or "").encode().lower().decode())


@pytest.fixture(scope="module")
def model(spark):
    """Train a model with a small head vocabulary, so most words are looked up through the join."""
    return train_class_model(
        documents(spark, ROWS), n_classes=8, clustered_words=40, head_words=60
    )


def test_scores_match_reference_implementation(spark, model, no_broadcast):
    counts = Counter(token for row in ROWS for token in [*tokens(row[1]), None])
    rows = [*ROWS[195:], (1, "Det1 NOUN2 unseen Ünï")]
    expected = []
    for doc_id, text, *_ in rows:
        units, _ = model.head.look_up(pa.array(tokens(text), pa.large_string()))
        classes = [0, 0, *model.classes[units]]
        token_counts = np.array([counts[token] for token in [*tokens(text), None]])
        base_score = np.log10(
            (token_counts + 0.1) / (counts.total() + 0.1 * (len(counts) + 1))
        ).sum()
        transition_probs = model.transitions[classes[:-2], classes[1:-1], classes[2:]]
        score = np.log10(
            transition_probs
            * (token_counts + SMOOTHING_PSEUDOCOUNT)
            / model.class_masses[classes[2:]]
        ).sum()
        expected.append(
            (
                doc_id,
                len(token_counts),
                np.count_nonzero(token_counts),
                base_score,
                score,
            )
        )

    actual = score_texts(documents(spark, rows), model).drop("perplexity").collect()
    sorted_results = (
        sorted(result, key=lambda r: (id_order(r[0]), r[3]))
        for result in (actual, expected)
    )
    for actual_row, expected_row in zip(*sorted_results, strict=True):
        assert actual_row[:3] == expected_row[:3] and actual_row[3:] == pytest.approx(
            expected_row[3:], rel=1e-9
        )
    assert model.train_tokens == counts.total()


def test_transition_and_emission_probabilities_sum_to_one(model):
    assert model.transitions.sum(axis=-1) == pytest.approx(1)
    vocabulary = model.vocabulary.toArrow()
    units, _ = model.head.look_up(
        vocabulary["word"].combine_chunks().cast(pa.large_string())
    )
    token_counts = np.bincount(
        model.classes[units], [*vocabulary["n"].to_numpy(), len(ROWS)], 8
    )
    type_counts = np.bincount(
        model.classes[[*units, *model.head.ending_units]], minlength=8
    )
    assert token_counts + SMOOTHING_PSEUDOCOUNT * type_counts == pytest.approx(
        model.class_masses
    )


@pytest.mark.parametrize("core_words", [1024, 16])
def test_exchange_clustering_recovers_parts_of_speech(spark, monkeypatch, core_words):
    monkeypatch.setattr(exchange, "CORE_WORDS", core_words)
    model = train_class_model(documents(spark, GRAMMATICAL_ROWS), n_classes=4)
    pos_units = (
        model.head.look_up(pa.array(pos_words, pa.large_string()))[0]
        for pos_words in PARTS_OF_SPEECH
    )
    assert sorted(tuple(set(model.classes[units[:-1]])) for units in pos_units) == [
        (1,),
        (2,),
        (3,),
    ]
    test_df = documents(
        spark,
        [(1, generate_sentences(999)), (2, generate_sentences(999, order=(2, 1, 0)))],
    )
    grammatical, scrambled = sorted(score_texts(test_df, model).collect())
    assert grammatical.perplexity < 10 and scrambled.perplexity > 100
    assert grammatical.score > grammatical.base_score


def test_words_at_min_count_are_clustered_individually(spark):
    # All these words share a suffix, so only context distinguishes nouns from verbs.
    word_groups = [[f"{pos}{n}ing" for n in range(4_200)] for pos in ("noun", "verb")]
    rows = [
        (n, f"the {noun} will {verb} " * 10)
        for n, (noun, verb) in enumerate(zip(*word_groups))
    ]
    model = train_class_model(documents(spark, rows), n_classes=8)
    nouns, verbs = (
        model.head.look_up(pa.array(group, pa.large_string()))[0][:-1]
        for group in word_groups
    )
    assert len({*nouns, *verbs}) == 8_400
    assert not set(model.classes[nouns]) & set(model.classes[verbs])


def test_tail_words_are_clustered_like_head_words(spark, monkeypatch, no_broadcast):
    monkeypatch.setattr(exchange, "CORE_WORDS", 16)
    docs_df = documents(spark, [*ROWS, (7000, f"det1 {'long' * 20} verb1 " * 10)])
    small_model, large_model = (
        train_class_model(docs_df, n_classes=8, head_words=n) for n in (20, 50_000)
    )
    tail_counts = [
        model.vocabulary.filter("class IS NOT NULL").count()
        for model in (small_model, large_model)
    ]
    assert tail_counts[0] > 200 and tail_counts[1] == 1
    assert np.array_equal(small_model.transitions, large_model.transitions)
    assert small_model.class_masses == pytest.approx(large_model.class_masses)
    small_scores, large_scores = (
        score_texts(docs_df, model).drop("doc_id").collect()
        for model in (small_model, large_model)
    )
    assert np.sort(small_scores, axis=0) == pytest.approx(
        np.sort(large_scores, axis=0), rel=1e-9
    )


def test_tail_words_are_not_materialized_per_occurrence(spark, monkeypatch):
    monkeypatch.setattr(exchange, "CORE_WORDS", 16)
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_files = get_parquet_mtimes(checkpoint_dir).keys()
    docs_df = documents(spark, [(n, generate_sentences(n)) for n in range(1_000)])
    scored_rows = score_texts(
        docs_df, train_class_model(docs_df, n_classes=4, head_words=2)
    ).collect()
    assert {(row.n_tokens, row.n_known) for row in scored_rows} == {(19, 19)} and len(
        scored_rows
    ) == 1_000
    new_files = get_parquet_mtimes(checkpoint_dir).keys() - existing_files
    assert sum(pq.read_metadata(file).num_rows for file in new_files) < 500


def test_find_best_class_maximizes_likelihood():
    def log_likelihood(matrix):
        class_counts = matrix.sum(axis=1)
        return sum(
            n * math.log(n) for n in matrix.flat if n
        ) - 2 * class_counts @ np.log(class_counts)

    for seed in range(50):
        rng = np.random.default_rng(seed)
        matrix, (following, preceding) = rng.integers(1, 30, (6, 6)) * 1.0, rng.poisson(
            4, (2, 6)
        )
        candidates = [matrix.copy() for _ in range(6)]
        for class_id, candidate in enumerate(candidates):
            exchange._add_to_class(candidate, class_id, following, preceding, 2)
        best_class = max(
            range(1, 5), key=lambda class_id: log_likelihood(candidates[class_id])
        )
        assert exchange.find_best_class(matrix, following, preceding, 2) == best_class


def test_model_trained_on_empty_corpus_returns_finite_scores(spark):
    model = train_class_model(documents(spark, []), n_classes=4)
    (row,) = score_texts(documents(spark, [(1, "a b")]), model).collect()
    assert (row.n_tokens, row.n_known, row.base_score) == (
        3,
        0,
        0,
    ) and -99 < row.score < 0
    assert score_texts(documents(spark, []), model).count() == 0
