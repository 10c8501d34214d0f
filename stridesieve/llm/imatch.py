"""I-Match fingerprints (Chowdhury et al., 2002) with randomised lexicons (Kolcz et al., 2004).

Very common and very rare terms are poor features, so the lexicon keeps only terms within a band of
inverse document frequency (IDF). A text's distinct lexicon terms are sorted and hashed, which makes
the hash insensitive to order, repetition, case, punctuation, stop words and typos. The same is done
for random subsets of the lexicon. An edit only changes the hashes of subsets that contain a changed
term, so sparser subsets tolerate larger edits.

A large group of near-duplicates makes all its own terms too common for the band. A text with too
few in-band terms therefore falls back to an extended lexicon that includes the common terms (Kolcz
and Chowdhury, 2008). Rare terms, including typos, are excluded from both lexicons.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_join,
    array_union,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    desc,
    explode,
    explode_outer,
    get,
    length,
    lit,
    log,
    lower,
    posexplode,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    split,
    when,
    xxhash64,
    zip_with,
)

from stridesieve.functions.binding import let
from stridesieve.llm.corpus import text_or_empty
from stridesieve.sources.scratch import materialize

# Fraction of the lexicon sampled into each random subset.
SUBSET_SHARES = (1 / 32,) * 12 + (1 / 128,) * 16 + (1 / 512,) * 16 + (1 / 2048,) * 16
MAX_SUBSETS = 127
MAX_BROADCAST_ENTRIES = 4_000_000
# A text has too few in-band terms once its ratio of common to in-band terms reaches this value.
COMMON_PER_BAND_TERM = 3
# Below this count, common terms may just be stop words, so use them only if they are the majority.
TELLING_COMMON_TERMS = 10

_ANCHOR = ""
_TERM_BITS = 56


@dataclass(frozen=True)
class Lexicon:
    """An I-Match lexicon. ``entries`` has ``size`` rows, one per ``term`` in each ``subset``.

    Subset 0 is the whole lexicon. ``frequency`` is the term's document frequency.
    ``common`` has ``common_size`` rows with the same schema, for terms too frequent for the band.
    """

    entries: DataFrame
    size: int
    common: DataFrame
    common_size: int


def build_lexicon(
    documents: DataFrame,
    band: tuple[float, float] = (0.2, 0.8),
    fractions: Sequence[float] = SUBSET_SHARES,
    seed: int = 0,
) -> Lexicon:
    """Build a lexicon of the terms whose normalised IDF over all documents lies in ``band``.

    Normalised IDF is 0 for a term in every text and 1 for a term in only one. Terms are lowercased
    runs of letters, marks and digits. Terms below the band are stored separately for the extended
    lexicon.
    """
    if len(fractions) > MAX_SUBSETS:
        raise ValueError(f"a lexicon has at most {MAX_SUBSETS} random subsets")
    n_docs = max(documents.count(), 2)
    terms = documents.select(explode(_extract_terms(text_or_empty())).alias("term"))
    frequencies = terms.groupBy("term").agg(count("*").alias("frequency"))
    idf = log(n_docs / col("frequency")) / math.log(n_docs)
    random_value = (
        shiftrightunsigned(xxhash64(lit(seed), "subset", "term"), 11) / 2.0**53
    )
    entries = (
        frequencies.filter((idf <= band[1]) & (col("term") != _ANCHOR))
        .select(
            "*", posexplode(lit([1.0, *map(float, fractions)])).alias("subset", "share")
        )
        .filter(random_value < col("share"))
    )
    entries = entries.select(
        "term", "frequency", "subset", (idf < band[0]).alias("is_common")
    )
    entries = materialize(entries, "lexicon")
    in_band, common = (
        entries.filter(col("is_common") == flag) for flag in (False, True)
    )
    in_band = in_band.drop("is_common")
    common = common.drop("is_common")
    return Lexicon(in_band, in_band.count(), common, common.count())


def fingerprint(
    rows: DataFrame, lexicon: Lexicon, keys: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keys`` columns and a ``fingerprint``, deduplicated by keys and text.

    A fingerprint lists ``subset:hash`` for each subset that shares a term with the text. A text
    covered by neither lexicon gets a single hash of all its sorted terms. If it has no terms, as
    with a null or empty text, the raw text is hashed instead.
    If the lexicon is small enough to broadcast, rows already partitioned by a key aren't shuffled.
    """
    key_cols = [f"key_{i}" for i in range(len(keys))]
    texts = rows.select(*keys, text_or_empty()).toDF(*key_cols, "text")
    # The leading space adds the sentinel term (_ANCHOR), so the inner join never drops a text.
    terms = _extract_terms(concat(lit(" "), "text")).alias("terms")
    texts = texts.select(*key_cols, xxhash64("text").alias("text_hash"), terms)
    n_terms = F.size("terms") - 1
    whole_hash = when(n_terms > 0, xxhash64(sort_array("terms"))).otherwise(
        texts.text_hash
    )
    texts = texts.withColumns({"n_terms": n_terms, "whole_hash": whole_hash})
    group_cols = ["text_hash", *key_cols, "n_terms", "whole_hash"]
    # With a plain explode, Spark would tokenise each text again to filter out empty arrays.
    terms = texts.select(*group_cols, explode_outer("terms").alias("term"))
    return (
        _join_lexicon(terms.select(*group_cols, _term_id(col("term"))), lexicon)
        .groupBy(*group_cols)
        .agg(_collect_signature_entries().alias("entries"))
        .select(*key_cols, _hash_subsets(col("entries"), col("whole_hash")))
        .toDF(*keys, "fingerprint")
    )


def fingerprint_similarity(one: Column, other: Column) -> Column:
    """Return the fraction of subsets with matching hashes, out of those in either fingerprint."""

    def extract_subset_ids(fingerprint: Column) -> Column:
        return regexp_extract_all(fingerprint, lit(r"(\d+):"))

    n_matches = F.size(array_intersect(split(one, " "), split(other, " ")))
    return n_matches / F.size(
        array_union(extract_subset_ids(one), extract_subset_ids(other))
    )


def _extract_terms(text: Column) -> Column:
    return array_distinct(split(lower(text), r"[^\p{L}\p{M}\p{N}]+"))


def _term_id(term: Column) -> Column:
    return shiftrightunsigned(xxhash64(term), 64 - _TERM_BITS).alias("term_id")


def _collect_signature_entries() -> Column:
    """Collect a text's sorted in-band entries, falling back to the extended lexicon if too few."""
    entry = shiftleft(col("subset").cast("long"), _TERM_BITS) + col("term_id")
    groups = [
        collect_set(when(col("is_common") == flag, entry)) for flag in (False, True)
    ]
    n_band_with_anchor, n_common = (
        F.size(F.filter(g, lambda e: e < 2**_TERM_BITS)) for g in groups
    )
    is_sparse = n_common >= COMMON_PER_BAND_TERM * (n_band_with_anchor - 1)
    is_informative = (n_common >= TELLING_COMMON_TERMS) | (
        2 * n_common > col("n_terms")
    )
    return sort_array(
        when(is_sparse & is_informative, concat(*groups)).otherwise(groups[0])
    )


def _hash_subsets(entries: Column, whole_hash: Column) -> Column:
    """Hash each subset's slice of ``entries``, which must be sorted by subset and term."""

    def get_subset_id(index: Column) -> Column:
        return shiftright(get(entries, index), _TERM_BITS)

    def hash_subset(start: Column, end: Column) -> Column:
        subset_entries = F.slice(
            entries, start + 1, coalesce(end, F.size(entries)) - start
        )
        digest = when(F.size(entries) == 1, whole_hash).otherwise(
            xxhash64(subset_entries)
        )
        return concat_ws(":", get_subset_id(start).cast("string"), F.hex(digest))

    indices = sequence(lit(0), F.size(entries) - 1)
    starts = F.filter(
        indices, lambda i: ~get_subset_id(i).eqNullSafe(get_subset_id(i - 1))
    )
    hashes = let(
        starts, lambda arr: zip_with(arr, F.slice(arr, 2, MAX_SUBSETS), hash_subset)
    )
    return array_join(hashes, " ")


def _join_lexicon(terms: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Join ``terms`` to the lexicon, producing one row for each subset that contains the term.

    If the lexicon is too large to broadcast, only its most frequent terms are broadcast. They cover
    most occurrences and include every hot key, so only occurrences of rarer terms are shuffled.
    """
    anchor = terms.sparkSession.range(1).select(lit(_ANCHOR), lit(2**62), lit(0))
    entries = lexicon.entries.union(anchor).withColumn("is_common", lit(False))
    entries = entries.union(lexicon.common.withColumn("is_common", lit(True)))
    entries = entries.select(_term_id(col("term")), "subset", "is_common", "frequency")
    if lexicon.size + lexicon.common_size <= MAX_BROADCAST_ENTRIES:
        return terms.join(broadcast(entries.drop("frequency")), "term_id")

    is_frequent = col("frequency") >= _min_broadcast_frequency(lexicon)
    frequent, rare = (
        entries.filter(cond).drop("frequency") for cond in (is_frequent, ~is_frequent)
    )
    unmatched = terms.join(broadcast(frequent), "term_id", "left_anti")
    return terms.join(broadcast(frequent), "term_id").union(
        unmatched.join(rare, "term_id")
    )


def _min_broadcast_frequency(lexicon: Lexicon) -> int:
    """Return the lowest power-of-two frequency cutoff whose entries fit the broadcast limit."""
    bits = length(F.bin("frequency")).alias("bits")
    histogram = lexicon.entries.union(lexicon.common).groupBy(bits).count()
    total = 0
    for bit_length, n_entries in histogram.orderBy(desc("bits")).collect():
        total += n_entries
        if total > MAX_BROADCAST_ENTRIES:
            return 1 << bit_length
    return 1
