"""Tests for toxicity detection. The insults and their misspellings are synthetic test data."""

import random
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stridesieve.llm.corpus import read_labels
from stridesieve.llm.fuzzy import TermTrie, allowed_edits
from stridesieve.llm.queries import toxicity_scores
from stridesieve.llm.toxicity import (
    THRESHOLD,
    HitScanner,
    ToxicityModel,
    drop_toxic,
    score_toxicity,
)
from stridesieve.llm.toxicity_training import train_toxicity
from tests.frames import make_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_row_counts,
    documents,
    generate_text,
)

LABEL_SCHEMA = "doc_id bigint, toxic int"
MODEL = ToxicityModel.from_terms(
    ["numbskull", "Dunce", "oaf", "blither-"], ordinary=["dance"]
)


def score(text, model=MODEL):
    (hits,), (n_words,) = HitScanner(model).scan(pa.array([text]))
    return model.score(hits, n_words)


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for char in source:
        previous, row = row, [row[0] + 1]
        for i, target_char in enumerate(target):
            row.append(
                min(
                    row[-1] + 1,
                    previous[i + 1] + 1,
                    previous[i] + (char != target_char),
                )
            )
    return row[-1]


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    *[st.lists(st.text("abé", min_size=1, max_size=9), max_size=20, unique=True)] * 2
)
def test_trie_matches_exactly_the_terms_within_allowed_edit_distance(terms, words):
    for word, matches in zip(words, TermTrie(terms).near(words)):
        distances = ((term, edit_distance(word, term)) for term in terms)
        assert set(matches) == {
            pair for pair in distances if pair[1] <= allowed_edits(pair[0])
        }


@pytest.mark.parametrize(
    "text",
    [
        "what a numbskull",
        "You DUNCE!!!",
        "such a numskul",
        "num8$kull",
        "dunc3###",
        "a blithering wreck",
        'He said "hello" you oaf "bye"',
        generate_text(1, 30_000) + " oaf",
    ],
    ids=lambda text: text[-20:],
)
def test_flags_toxic_terms_regardless_of_spelling_or_position(text):
    assert score(text) >= THRESHOLD


@pytest.mark.parametrize(
    "text",
    [
        "",
        "a dance under an oak, with a loaf",
        'She wrote "you numbskull, you dunce, you oaf" and left',
        "the word dunce is old",
        "it means 'oaf' there",
        "> you numbskull\nPlease stay polite.",
        "Il a dit « dunce » hier",
    ],
)
def test_does_not_flag_benign_words_or_quotations(text):
    assert score(text) < THRESHOLD


def test_hits_include_span_term_distance_and_context(spark):
    (row,) = score_toxicity(documents(spark, [(1, "😀 you Dunze")]), MODEL).collect()
    assert row.hits == [(6, 11, "dunze", "dunce", 1, "addressed")]


def test_filter_drops_toxic_rows_and_keeps_edge_case_rows(spark):
    docs_df = documents(
        spark, [*EDGE_CASE_ROWS, (9006, "you oaf"), (None, "dunce"), (None, "dunce")]
    )
    clean_df = drop_toxic(docs_df, MODEL)
    assert clean_df.columns == docs_df.columns
    assert collect_row_counts(clean_df, "doc_id", "text") == Counter(
        row[:2] for row in EDGE_CASE_ROWS
    )


def test_training_learns_toxic_terms_and_ignores_cooccurring_benign_words(spark):
    rng = random.Random(1)
    terms = ["zorxhead", "wyxqueen", "jiggloxy"]
    rows = [
        (n, f"{generate_text(n, 40)} {rng.choice(terms) if n < 60 else 'zorxheap'}")
        for n in range(90)
    ]
    rows += [(n, generate_text(n, 40)) for n in range(90, 400)]
    rows += [(n, f"{generate_text(n, 40)} bystander zorxhead") for n in range(-30, 0)]
    labels = [
        *((n, int(n < 60)) for n, _ in rows),
        (None, 1),
        (9001, 0),
        (9005, None),
        (0, 0),
    ]
    model = train_toxicity(
        documents(spark, [*rows, *EDGE_CASE_ROWS]), make_df(spark, LABEL_SCHEMA, labels)
    )
    assert set(model.terms) == set(terms)
    assert score(f"{generate_text(1, 40)} wyxquen", model) >= THRESHOLD
    assert score("a bystander near the zorxheap", model) < THRESHOLD
    assert score('he wrote "zorxhead" there', model) < THRESHOLD


def test_training_learns_more_terms_than_candidate_batch_size(spark):
    terms = ["zorxhead", "wyxqueen", "jiggloxy", "vlumphat", "chozzwit"]
    rows = [
        (n, f"{generate_text(n, 10)} {terms[n % 5] if n < 25 else ''}")
        for n in range(200)
    ]
    labels_df = make_df(spark, LABEL_SCHEMA, [(n, int(n < 25)) for n in range(200)])
    assert set(
        train_toxicity(documents(spark, rows), labels_df, max_terms=2).terms
    ) == set(terms)


def test_training_on_empty_input_yields_only_seed_terms(spark):
    empty_df = documents(spark, [])
    model = train_toxicity(
        empty_df, make_df(spark, LABEL_SCHEMA, []), seed_terms=["oaf"]
    )
    assert list(model.terms) == ["oaf"] and drop_toxic(empty_df, model).count() == 0


def test_query_f1_score_on_held_out_labels(spark, medium_dir):
    scored_df = toxicity_scores(spark, medium_dir).filter("held_out")
    confusion = collect_row_counts(
        scored_df.join(read_labels(spark, medium_dir), "doc_id"), "toxic", "predicted"
    )
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[0, 1] + confusion[1, 0])
        >= 0.75
    )
