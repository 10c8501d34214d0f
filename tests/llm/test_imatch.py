import math
import random
from collections import Counter, defaultdict

import pytest
import regex
from pyspark.sql.functions import col, lit

from stridesieve.llm import imatch
from stridesieve.llm.imatch import build_lexicon, fingerprint, fingerprint_similarity
from tests.frames import make_df, get_physical_plan
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text

ORIGINAL_TEXT = generate_text(0, 400)
VARIANTS = {
    1000: " ".join(random.Random(1).sample(ORIGINAL_TEXT.upper().split() * 2, 800))
    + ", ba typoxq!",
    1001: f"{ORIGINAL_TEXT} {generate_text(1, 20)}",
    1002: f"{ORIGINAL_TEXT[:1200]} {generate_text(1, 200)}",
}
ROWS = [
    *((n, generate_text(n, 400)) for n in range(150)),
    *VARIANTS.items(),
    *EDGE_CASE_ROWS,
]


def terms(text):
    return set(regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower()))


@pytest.fixture(scope="module")
def lexicon(spark):
    return build_lexicon(documents(spark, ROWS))


@pytest.fixture(scope="module")
def prints(spark, lexicon):
    return fingerprint(documents(spark, ROWS), lexicon).collect()


def test_lexicon_contains_terms_within_idf_range(lexicon):
    doc_freqs = Counter(term for row in ROWS for term in terms(row[1]))
    expected = {
        t: n
        for t, n in doc_freqs.items()
        if 0.2 <= math.log(len(ROWS) / n, len(ROWS)) <= 0.8
    }
    assert (
        dict(lexicon.entries.filter("subset = 0").drop("subset").collect()) == expected
    )
    assert lexicon.size / len(expected) == pytest.approx(
        1 + sum(imatch.SUBSET_SHARES), rel=0.05
    )


def test_hashes_match_iff_subset_terms_match(lexicon, prints):
    subsets, fingerprints_by_id, hash_term_pairs = defaultdict(set), dict(prints), set()
    for entry in lexicon.entries.collect():
        subsets[str(entry.subset)].add(entry.term)
    for doc_id, text in ROWS[:153]:
        hashes, doc_terms = dict(
            part.split(":") for part in fingerprints_by_id[doc_id].split()
        ), terms(text)
        assert set(hashes) == {
            name for name, subset_terms in subsets.items() if subset_terms & doc_terms
        }
        hash_term_pairs |= {
            (digest, (name, *sorted(subsets[name] & doc_terms)))
            for name, digest in hashes.items()
        }
    assert all(
        len(set(values)) == len(hash_term_pairs) for values in zip(*hash_term_pairs)
    )


def test_similarity_decreases_with_edit_size(spark, prints):
    fingerprints_by_id = dict(prints)
    pairs_df = make_df(
        spark,
        "a string, b string",
        [(fingerprints_by_id[0], fingerprints_by_id[n]) for n in [*VARIANTS, 2]],
    )
    (equivalent,), (minor_edit,), (major_edit,), (unrelated,) = pairs_df.select(
        fingerprint_similarity(pairs_df.a, pairs_df.b)
    ).collect()
    assert equivalent == 1 and 1 > minor_edit > 0.7 > major_edit > 0.1 > unrelated


def test_near_duplicates_making_up_a_third_of_corpus_remain_similar(spark):
    # The edits and typos are synthetic test data.
    equivalent_texts = [
        ORIGINAL_TEXT.upper(),
        ORIGINAL_TEXT.replace(" ", ",\n "),
        f"{ORIGINAL_TEXT} typoxq",
    ]
    edited_texts = [
        ORIGINAL_TEXT.replace(max(ORIGINAL_TEXT.split(), key=len), "typoxz")
    ]
    edited_texts += [f"{ORIGINAL_TEXT} {generate_text(n, 3)}" for n in range(1, 196)]
    texts = [
        ORIGINAL_TEXT,
        *equivalent_texts,
        *edited_texts,
        *(generate_text(n, 400) for n in range(1, 401)),
    ]
    docs_df = documents(spark, list(enumerate(texts)))
    fingerprints_df = fingerprint(docs_df, build_lexicon(docs_df))
    original_fingerprint = lit(fingerprints_df.filter("doc_id = 0").first().fingerprint)
    rows = fingerprints_df.select(
        "doc_id",
        fingerprint_similarity(original_fingerprint, fingerprints_df.fingerprint),
    ).collect()
    similarities = [value for _, value in sorted(rows)]
    assert (
        similarities[:4] == [1] * 4
        and min(similarities[4:200]) > 0.8
        and max(similarities[200:]) < 0.2
    )


def test_fingerprint_falls_back_to_rare_terms(spark, lexicon):
    rows = [(1, "ba quux zorb"), (2, "Zorb, QUUX ba!"), (3, "ba wyx vlim")]
    fingerprints_by_id = dict(fingerprint(documents(spark, rows), lexicon).collect())
    assert fingerprints_by_id[1] == fingerprints_by_id[2] != fingerprints_by_id[3]


def test_edge_case_rows_get_one_fingerprint_per_id_and_text(prints):
    assert Counter(row.doc_id for row in prints) == Counter(row[0] for row in set(ROWS))
    fingerprints_by_id = dict(prints)
    assert (
        fingerprints_by_id[9001]
        == fingerprints_by_id[9002]
        != fingerprints_by_id[9003]
        != fingerprints_by_id[2**63 - 1]
    )


def test_fingerprints_unchanged_when_lexicon_exceeds_broadcast_limit(
    spark, lexicon, prints, monkeypatch
):
    monkeypatch.setattr(imatch, "MAX_BROADCAST_ENTRIES", lexicon.size // 2)
    assert Counter(fingerprint(documents(spark, ROWS), lexicon).collect()) == Counter(
        prints
    )


def test_prepartitioned_input_is_not_reshuffled(spark, lexicon):
    plan = get_physical_plan(
        fingerprint(documents(spark, ROWS).repartition(col("doc_id")), lexicon)
    )
    assert plan.count("Exchange hashpartitioning") == 1 and "Python" not in plan


def test_empty_input_returns_no_fingerprints(spark):
    docs_df = documents(spark, [])
    assert fingerprint(docs_df, build_lexicon(docs_df)).count() == 0
