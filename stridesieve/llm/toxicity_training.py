"""Train a toxicity lexicon, its fuzzy-match weights and its context factors from labelled data.

Spark counts the words and stems in the labelled texts, then finds exact and fuzzy matches for the
top candidates. A candidate is selected if it covers toxic texts that stronger terms miss, or if it
has strong evidence on its own and doesn't merely co-occur with one of them. Candidates are
evaluated in batches, and later batches prioritize terms from toxic texts that are still uncovered.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    desc,
    explode,
    expr,
    length,
    lit,
    substring,
    when,
    xxhash64,
)

from stridesieve.llm.batches import map_slices
from stridesieve.llm.corpus import doc_id, doc_key, text_or_empty
from stridesieve.llm.fuzzy import MAX_EDITS, MAX_TERM_LENGTH, STEM
from stridesieve.llm.ranking import among_smallest_hashes
from stridesieve.llm.shingles import build_shingle_sets
from stridesieve.llm.toxicity import (
    CONTEXT_PRIORS,
    THRESHOLD,
    TermMatcher,
    HitScanner,
    ToxicityModel,
    NormalizedWords,
    fold,
    prior_weights,
)
from stridesieve.operators.projection import union_all
from stridesieve.sources.scratch import materialize

MIN_PRECISION = 0.75
MIN_FAMILY_PRECISION = 0.9
STEM_LENGTHS = range(4, 9)
MIN_COVERED_EXAMPLES = 3
STRONG_LLR_THRESHOLD = 10.0
MAX_OVERLAP = 0.9
PRIOR_PSEUDOCOUNT = 2
RIDGE_PENALTY = 2.0
FITTING_STEPS = 500


@dataclass(frozen=True)
class _Candidate:
    """A candidate term and the toxic examples it matches, exactly or including reliable variants."""

    term: str
    evidence: float
    exact: frozenset[int]
    near: frozenset[int]


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    seed_terms: Iterable[str] = (),
    max_labelled: int = 200_000,
    max_terms: int = 500,
) -> ToxicityModel:
    """Fit a toxicity model to ``labels``, which has columns ``doc_id`` and ``toxic`` (0 or 1).

    Label rows with nulls are dropped, and an id with conflicting labels is treated as toxic. Exact
    duplicates and most near-duplicates count as one example. Learning terms requires both classes;
    otherwise the model contains only the seed terms.

    Args:
        seed_terms: Words to always include in the lexicon. Their weights are still learned.
        max_labelled: Maximum number of labelled rows to train on, sampled by id hash.
        max_terms: Maximum number of candidates per batch. This doesn't limit the lexicon size.
    """
    seeds = sorted(set(map(fold, seed_terms)))
    sampled = _sample_examples(documents, labels, max_labelled)
    n_examples, n_toxic = sampled.agg(F.count("*"), count_if("toxic")).first()
    if not n_examples:
        return ToxicityModel.from_terms(seeds)

    examples = documents.select(doc_key(), text_or_empty()).join(
        broadcast(sampled), "doc_key"
    )
    examples = examples.select(xxhash64("doc_key").alias("example"), "toxic", "text")
    terms, covered_ids, matches = _find_terms(
        examples, seeds, n_toxic / n_examples, max_terms
    )

    matches = matches.filter(col("term").isin(terms))
    weights, benign_words = _estimate_term_weights(matches, terms)
    uncovered_toxic_rate = (n_toxic - len(covered_ids) + 0.1) / (
        n_examples - len(covered_ids) + 10
    )
    background_rate = min(uncovered_toxic_rate, THRESHOLD / 3)
    model = ToxicityModel(
        weights, benign_words, _estimate_context_factors(matches), background_rate
    )
    return replace(model, coefficients=_fit_coefficients(examples, model))


def _sample_examples(documents: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """Sample up to ``limit`` (``doc_key``, ``toxic``) rows, deduplicated by label and MinHash."""

    def compute_min_shingles(batch: pa.RecordBatch) -> dict:
        min_shingles = [
            shingles[0] for shingles in build_shingle_sets(batch["text"], width=8)
        ]
        return {"family": np.array(min_shingles, np.uint64).view(np.int64)}

    labels = labels.select(doc_id(), col("toxic").cast("int")).dropna()
    labels = labels.filter(
        among_smallest_hashes(xxhash64("doc_id"), limit, labels.count())
    )
    labels = labels.groupBy("doc_id").agg((F.max("toxic") > 0).alias("toxic"))
    labels = labels.orderBy(xxhash64("doc_id")).limit(limit)
    labelled = documents.select(doc_id(), doc_key(), text_or_empty()).join(
        broadcast(labels), "doc_id"
    )
    fingerprints = map_slices(
        labelled, compute_min_shingles, "family long", ["doc_key", "toxic"]
    )
    sampled = fingerprints.groupBy("family", "toxic").agg(
        F.min("doc_key").alias("doc_key")
    )
    sampled = sampled.orderBy(xxhash64("doc_key")).limit(limit)
    return materialize(sampled.select("doc_key", "toxic"), "examples")


def _find_terms(
    examples: DataFrame, seeds: Sequence[str], base_rate: float, batch_size: int
) -> tuple[list[str], set[int], DataFrame]:
    """Return the selected terms, the toxic examples they cover, and all evaluated terms' matches.

    The search stops once a batch adds no term and no remaining candidate has the counts to qualify.
    """

    def exclude_values(
        df: DataFrame, column: str, values: Iterable, dtype: pa.DataType
    ) -> DataFrame:
        excluded = df.sparkSession.createDataFrame(
            pa.table({column: pa.array(list(values), dtype)})
        )
        return df.join(broadcast(excluded), column, "left_anti")

    ranking = [expr("3 * toxic - 2 * texts").desc(), desc("uses"), "term"]
    batch_rows = []
    if 0 < base_rate < 1:
        pool = materialize(_find_high_precision_terms(examples), "term-candidates")
        first_batch = pool.orderBy(*ranking).limit(batch_size)
        batch_rows = first_batch.select("term", lit(True).alias("promising")).collect()

    batch = {*seeds, *(row.term for row in batch_rows)}
    evaluated = set()
    candidates = []
    match_dfs = []
    while batch or not match_dfs:
        evaluated |= batch
        match_dfs.append(
            materialize(_find_term_matches(examples, batch), "term-sightings")
        )
        candidates += _build_candidates(match_dfs[-1], base_rate)
        terms, covered_ids = _select_terms(candidates, seeds)
        if len(batch_rows) < max(batch_size, 1) or (
            batch.isdisjoint(terms) and not batch_rows[-1].promising
        ):
            break
        uncovered = exclude_values(
            examples.filter("toxic"), "example", covered_ids, pa.int64()
        )
        gains = _count_terms(uncovered).select("term", col("toxic").alias("gain"))
        remaining = (
            exclude_values(pool, "term", evaluated, pa.string())
            .join(gains, "term", "left")
            .fillna(0)
        )
        can_reach_llr = col("toxic") * -math.log(base_rate) >= STRONG_LLR_THRESHOLD
        remaining = remaining.withColumn(
            "promising", can_reach_llr | (col("gain") >= MIN_COVERED_EXAMPLES)
        )
        order = [desc("promising"), desc("gain"), *ranking]
        batch_rows = (
            remaining.filter("promising OR gain > 0")
            .orderBy(*order)
            .limit(batch_size)
            .collect()
        )
        batch = {row.term for row in batch_rows}
    return terms, covered_ids, union_all(*match_dfs)


def _count_terms(examples: DataFrame) -> DataFrame:
    """Count ``uses``, ``texts``, ``toxic`` and ``words`` for each ``term`` (a word or stem)."""

    def count_words(batch: pa.RecordBatch) -> dict:
        words = NormalizedWords(batch["text"])
        n_rows = len(batch)
        pairs = (
            pa.array(words.indices.astype(np.int64) * n_rows + words.owners)
            .unique()
            .to_numpy()
        )
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)
        word_ids = {
            "uses": words.indices,
            "texts": pairs // n_rows,
            "toxic": pairs[is_toxic[pairs % n_rows]] // n_rows,
        }
        counts = {
            key: np.bincount(ids, minlength=len(words.distinct))
            for key, ids in word_ids.items()
        }
        return {"word": words.distinct, **counts}

    sums = [F.sum(name).alias(name) for name in ("uses", "texts", "toxic")]
    words = map_slices(
        examples, count_words, "word string, uses long, texts long, toxic long"
    )
    words = words.filter(length("word") <= MAX_TERM_LENGTH).groupBy("word").agg(*sums)
    stems = (
        when(length("word") > n, concat(substring("word", 1, n), lit(STEM)))
        for n in STEM_LENGTHS
    )
    terms = words.withColumn("term", explode(array_compact(array("word", *stems))))
    return terms.groupBy("term").agg(*sums, F.count("*").alias("words"))


def _find_high_precision_terms(examples: DataFrame) -> DataFrame:
    is_stem = col("term").endswith(STEM)
    precision = col("toxic") / col("texts")
    is_precise_stem = (col("words") > 1) & (precision >= MIN_FAMILY_PRECISION)
    is_precise = when(is_stem, is_precise_stem).otherwise(precision >= MIN_PRECISION)
    return _count_terms(examples).filter(is_precise)


def _find_term_matches(examples: DataFrame, terms: Iterable[str]) -> DataFrame:
    """Return one row per example, word and matched term, with the first context of exact matches."""
    matcher = TermMatcher(sorted(terms))

    def match_batch(batch: pa.RecordBatch) -> dict:
        words = NormalizedWords(batch["text"])
        matches = matcher.matches(words)
        hits = words.places_of(matches)
        pairs = words.owners[hits] * len(words.distinct) + words.indices[hits]
        hits = hits[np.unique(pairs, return_index=True)[1]]
        records = [
            (
                pos,
                words.distinct[word_id],
                term,
                edits,
                None if edits else words.context(pos),
            )
            for pos, word_id in zip(hits.tolist(), words.indices[hits].tolist())
            for term, edits in matches[word_id]
        ]
        positions, *columns = zip(*records) if records else [[]] * 5
        row_indices = words.owners[list(positions)]
        labels = {name: batch[name].take(row_indices) for name in ("example", "toxic")}
        return labels | dict(zip(("word", "term", "distance", "context"), columns))

    schema = "example long, toxic boolean, word string, term string, distance int, context string"
    return map_slices(examples, match_batch, schema).distinct()


def _build_candidates(matches: DataFrame, base_rate: float) -> list[_Candidate]:
    """Build a candidate per qualifying term, at the edit distance that maximizes its evidence."""
    nearest = matches.groupBy("term", "example", "toxic").agg(
        F.min("distance").alias("distance")
    )
    distance_stats = nearest.groupBy("term", "distance").agg(
        collect_list(when(col("toxic"), col("example"))), count_if(~col("toxic"))
    )
    stats_by_term = defaultdict(list)
    for term, *stats in distance_stats.collect():
        stats_by_term[term].append(stats)

    candidates = []
    for term, term_stats in stats_by_term.items():
        term_stats.sort()
        exact_ids = frozenset(term_stats[0][1])
        matched_ids = frozenset()
        n_clean = 0
        options = []
        for distance, toxic_ids, clean_count in term_stats:
            matched_ids = matched_ids.union(toxic_ids)
            n_clean = n_clean + clean_count
            precision = len(matched_ids) / (len(matched_ids) + n_clean)
            if precision >= (MIN_FAMILY_PRECISION if distance else MIN_PRECISION):
                llr = _log_likelihood_ratio(len(matched_ids), n_clean, base_rate)
                options.append(_Candidate(term, llr, exact_ids, matched_ids))
        if options:
            candidates.append(max(options, key=lambda option: option.evidence))
    return candidates


def _log_likelihood_ratio(n_toxic: int, n_clean: int, base_rate: float) -> float:
    """Return the one-sided log-likelihood ratio of the counts against the toxicity base rate."""
    total = n_toxic + n_clean
    if n_toxic <= base_rate * total:
        return 0.0
    expected = ((n_toxic, base_rate * total), (n_clean, (1 - base_rate) * total))
    return sum(count * math.log(count / mean) for count, mean in expected if count)


def _select_terms(
    candidates: Sequence[_Candidate], seeds: Sequence[str]
) -> tuple[list[str], set[int]]:
    selected: list[_Candidate] = []
    covered_ids: set[int] = set()
    for candidate in sorted(
        candidates, key=lambda c: (-c.evidence, -len(c.term), c.term)
    ):
        adds_coverage = (
            candidate.evidence > 0
            and len(candidate.near - covered_ids) >= MIN_COVERED_EXAMPLES
        )
        has_independent_evidence = candidate.evidence >= STRONG_LLR_THRESHOLD and all(
            len(candidate.exact & other.exact) < MAX_OVERLAP * len(candidate.exact)
            for other in selected
        )
        if adds_coverage or has_independent_evidence or candidate.term in seeds:
            selected.append(candidate)
            covered_ids |= candidate.near
    return sorted({*seeds, *(candidate.term for candidate in selected)}), covered_ids


def _estimate_term_weights(
    matches: DataFrame, terms: Sequence[str]
) -> tuple[dict, frozenset[str]]:
    """Return each term's precision by edit distance, and the matched words found to be benign.

    Fuzzy matches are ignored in toxic texts that also contain an exact match. Each benign word
    counts as one false positive against all of the term's variants, because the full corpus will
    contain more words like it.
    """
    covered = matches.filter("toxic AND distance = 0").select("example")
    fuzzy_matches = matches.filter("distance > 0").join(covered, "example", "left_anti")
    spellings = matches.filter("distance = 0").unionByName(fuzzy_matches)
    spellings = spellings.groupBy("term", "distance", "word").agg(
        count_if("toxic"), F.count("*")
    )
    counts = defaultdict(lambda: np.zeros(2))
    benign_words = set()
    for term, distance, word, n_toxic, n_texts in spellings.collect():
        if 2 * n_toxic >= n_texts or word == term:
            counts[term, distance] += n_toxic, n_texts
        elif word not in terms:
            benign_words.add(word)
            for edits in range(min(distance, 1), MAX_EDITS + 1):
                counts[term, edits] += 0, 1

    def compute_weights(term: str) -> tuple[float, ...]:
        priors = enumerate(prior_weights(term))
        return tuple(
            _smoothed_rate(*counts[term, distance], prior) for distance, prior in priors
        )

    return {term: compute_weights(term) for term in terms}, frozenset(benign_words)


def _estimate_context_factors(matches: DataFrame) -> dict[str, float]:
    """Estimate each context's toxicity rate from examples whose exact matches all occur in it."""
    per_example = matches.filter("distance = 0").groupBy("example", "toxic")
    contexts = per_example.agg(collect_set("context").alias("contexts"))
    single_context = contexts.filter("size(contexts) = 1").groupBy(col("contexts")[0])
    counts = single_context.agg(count_if("toxic"), F.count("*")).collect()
    rates = {
        name: _smoothed_rate(n_toxic, n_texts, CONTEXT_PRIORS[name])
        for name, n_toxic, n_texts in counts
    }
    return CONTEXT_PRIORS | rates


def _fit_coefficients(examples: DataFrame, model: ToxicityModel) -> tuple[float, ...]:
    """Fit a logistic regression on the examples with direct hits.

    A ridge penalty shrinks the coefficients toward the model's current values.
    """
    scanner = HitScanner(model)

    def extract_features(hits: list[dict], n_words: int) -> list[float] | None:
        direct_hits = [
            hit for hit in hits if model.contexts[hit["context"]] >= THRESHOLD
        ]
        return model.features(direct_hits, n_words) if direct_hits else None

    def featurize_batch(batch: pa.RecordBatch) -> dict:
        return {"features": list(map(extract_features, *scanner.scan(batch["text"])))}

    rows = map_slices(
        examples, featurize_batch, "features array<double>", ["example", "toxic"]
    )
    rows = sorted(rows.dropna().distinct().collect())
    prior = coefs = np.array(model.coefficients)
    inputs = np.array([row.features for row in rows]).reshape(-1, len(prior))
    labels = np.array([row.toxic for row in rows], float)
    # This Hessian bound guarantees that every step improves the fit (Böhning and Lindsay, 1988).
    inv_hessian_bound = np.linalg.inv(
        inputs.T @ inputs / 4 + RIDGE_PENALTY * np.eye(len(prior))
    )
    for _ in range(FITTING_STEPS):
        probs = (1 + np.tanh(inputs @ coefs / 2)) / 2
        coefs = coefs + inv_hessian_bound @ (
            inputs.T @ (labels - probs) - RIDGE_PENALTY * (coefs - prior)
        )
    return tuple(coefs.tolist())


def _smoothed_rate(n_toxic: float, n_texts: float, prior: float) -> float:
    return float((n_toxic + PRIOR_PSEUDOCOUNT * prior) / (n_texts + PRIOR_PSEUDOCOUNT))
