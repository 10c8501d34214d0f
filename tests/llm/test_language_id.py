import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr

from stridesieve.llm.corpus import read_documents
from stridesieve.llm.language_id import identify_languages, train_identifier
from stridesieve.llm.queries import predicted_languages
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_row_counts,
    documents,
    generate_text,
)

SYLLABLES = {
    "aa": "ba de fi go ku la me ni po ru sa te",
    "bb": "ba de fi sch ung ei keit ö ver",
    "cc": "да не по ст ов 漢 字",
}
ROWS = [
    (1000 * i + n, generate_text(n, 40, syllables), language)
    for i, (language, syllables) in enumerate(SYLLABLES.items())
    for n in range(300)
]


@pytest.fixture(scope="module")
def identifier(spark):
    return train_identifier(documents(spark, [*ROWS, *EDGE_CASE_ROWS]))


def four_grams(text):
    padded = "   " + "".join(
        f"{word} " for word in re.findall(r"[^\W\d_]+", text.lower())
    )
    return [padded[i : i + 4] for i in range(len(padded) - 3)]


def kneser_ney(counts, gram):
    if not gram:
        return 2.0**-16
    p_lower = kneser_ney(Counter(seen[1:] for seen in counts), gram[1:])
    next_counts = [n for seen, n in counts.items() if seen[:-1] == gram[:-1]]
    if not next_counts:
        return p_lower
    n1, n2 = (1 + list(counts.values()).count(n) for n in (1, 2))
    discount = n1 / (n1 + 2 * n2)
    return (
        max(counts[gram] - discount, 0) + discount * len(next_counts) * p_lower
    ) / sum(next_counts)


def test_cross_entropies_match_reference_kneser_ney(spark, identifier):
    training_rows = documents(spark, ROWS).filter("lang = 'bb'").collect()
    counts = Counter(gram for row in training_rows for gram in four_grams(row.text))
    text = "  Verkeit, 12 quizö-BA!"
    expected = np.mean(
        [-np.log2(kneser_ney(counts, gram)) for gram in four_grams(text)]
    )
    entropies, lengths = identifier.models.cross_entropies(pa.array(["", text, "?"]))
    assert entropies[1, 1] == pytest.approx(expected, rel=1e-5)
    assert lengths.tolist() == [0, len(four_grams(text)), 0]


def test_pruned_model_probabilities_sum_to_one(spark):
    models = train_identifier(documents(spark, ROWS[::10]), max_grams=300).models
    context = int.from_bytes(" ba".encode("utf-16-be")) << 16
    grams = np.arange(1 << 16, dtype=np.uint64) + np.uint64(context)
    assert models.probabilities(grams, 0).sum() == pytest.approx(1, abs=1e-5)


def test_pruning_emits_warning(spark):
    with pytest.warns(UserWarning, match="keeps only 300 of"):
        train_identifier(documents(spark, ROWS[::10]), max_grams=300)


def test_retains_millions_of_ngrams_by_default(spark):
    # Synthetic text of random CJK ideographs, so almost every bigram is unique.
    code_points = np.random.default_rng(0).integers(0x4E00, 0x9FA0, (70, 10_000))
    texts = ["".join(map(chr, row)) for row in code_points]
    rows = [(n, text, "zz") for n, text in enumerate(texts)]
    (tables,) = train_identifier(documents(spark, rows)).models.tables
    grams = {gram for text in texts for gram in four_grams(text)}
    expected = [len({gram[-order:] for gram in grams}) for order in range(1, 5)]
    assert sum(expected) > 2_000_000
    assert [len(probabilities._hashes) - 1 for probabilities, _ in tables] == expected


def test_retains_language_when_all_its_ngrams_are_pruned(spark):
    pruned = train_identifier(documents(spark, ROWS[::3]), max_grams=1)
    assert pruned.models.languages == list(SYLLABLES)
    assert np.isfinite(pruned.calibration.usual).all()


def test_identifies_known_languages_and_rejects_unknown(spark, identifier):
    syllables = SYLLABLES | {"und": "wy xo qua zzi chro th"}
    rows = [
        (n, generate_text(5000 + n, 40, syllables[lang]))
        for n, lang in enumerate(list(syllables) * 25)
    ]
    predictions = sorted(
        identify_languages(documents(spark, rows), identifier, 0.03).collect()
    )
    expected = list(syllables) * 25
    assert sum(row.language == lang for row, lang in zip(predictions, expected)) >= 93
    assert all(
        lang in (row.closest, row.language) for row, lang in zip(predictions, expected)
    )
    assert all(0 < row.confidence <= 1 for row in predictions)


def test_preserves_edge_case_rows_and_marks_texts_without_letters_undetermined(
    spark, identifier
):
    result_df = identify_languages(
        documents(spark, [*EDGE_CASE_ROWS, (7, "12 ?")]), identifier
    )
    assert collect_row_counts(result_df, "doc_id") == Counter(
        row[:1] for row in [*EDGE_CASE_ROWS, (7,)]
    )
    undetermined = collect_row_counts(
        result_df.filter("closest = 'und' AND confidence = 0"), "doc_id"
    )
    assert set(undetermined) == {(None,), (9001,), (9002,), (9003,), (7,)}


def test_untrained_identifier_returns_undetermined(spark):
    untrained = train_identifier(documents(spark, []))
    assert (
        identify_languages(documents(spark, [(1, "text")]), untrained).first().closest
        == "und"
    )
    assert identify_languages(documents(spark, []), untrained).count() == 0


def test_query_accuracy_on_held_out_texts(spark, medium_dir):
    result_df = predicted_languages(spark, medium_dir).join(
        read_documents(spark, medium_dir), "doc_id"
    )
    assert (
        result_df.filter("held_out").agg(expr("avg(int(lang = lang_pred))")).first()[0]
        >= 0.97
    )
