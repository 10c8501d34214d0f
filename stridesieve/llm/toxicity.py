"""Lexicon-based toxicity scoring with fuzzy matching and context weighting.

Each hit is weighted by how reliably its term indicates abuse at that edit distance, and hits count
more when they are diverse and dense. The context window around each hit then scales the score: an
insult aimed at the reader gets full weight, while a quoted or reported one is down-weighted. All
weights can be learned from labels with :mod:`stridesieve.llm.toxicity_training`. Scoring requires
no shuffle.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from stridesieve.llm.batches import (
    WordCache,
    sizes_to_offsets,
    buffers_to_strings,
    find_runs,
    map_characters,
    map_slices,
    offsets_to_parent_indices,
    to_list,
)
from stridesieve.llm.corpus import doc_id, doc_key, text_or_empty
from stridesieve.llm.fuzzy import STEM, Matches, TermTrie, allowed_edits
from stridesieve.llm.joins import drop_documents

THRESHOLD = 0.3
MIN_WEIGHT = 0.11
WINDOW_WORDS = 4
WINDOW_CHARACTERS = 200

# Seed lexicon of common insults in English, German, French and Spanish.
COMMON_INSULTS = (
    "asshole bastard bitch dickhead dimwit douchebag dumbass fuck fuck- halfwit idiot imbecile "
    "jackass loser moron motherfuck- nitwit scum scumbag shithead stupid twat wanker "
    "arschloch dummkopf vollidiot abruti connard salaud gilipollas idiota imbécil pendejo"
).split()

# Prior weight of each context before training, ordered from direct abuse to mere mention.
CONTEXT_PRIORS = {
    "addressed": 0.98,
    "plain": 0.9,
    "reported": 0.28,
    "quoted": 0.2,
    "cited": 0.08,
}

# Words in English, German, French and Spanish that address the reader or signal reported speech.
SECOND_PERSON_WORDS = frozenset(
    "you your yourself u du dich dein tu toi vous tú eres usted".split()
)
REPORTED_SPEECH_WORDS = frozenset(
    "said says wrote called calling quoted word term slur insult sagte schrieb nannte wort "
    "dit écrit traité mot insulte dijo escribió llamó palabra insulto".split()
)

# Leetspeak substitutions. Digits always apply; symbols apply only between two letters.
LOOKALIKE_DIGITS = dict(zip("013457", "oieast"))
LOOKALIKE_SYMBOLS = {"@": "a", "$": "s", "*": "*", "\u200b": "*", "\u00ad": "*"}

_SYMBOL = 1 << 24
_LETTERS = re.compile(r"[^\W\d_]+")
_OPEN_QUOTE = re.compile(r'(?:[„«]|["“](?<![^\s(\[:].))[^"“”„«»]*$')
_CLOSING_QUOTE = re.compile(r'[^"“”„«»]*["“”»]')


@dataclass(frozen=True)
class ToxicityModel:
    """A weighted lexicon for toxicity scoring.

    Attributes:
        terms: For each term, the probability that a word at edit distance 0, 1 or 2 is abusive.
        ordinary: Allowlist of benign words that would otherwise fuzzy-match a term.
        contexts: The score multiplier for each context.
        background: The baseline score of a text with no hits.
        coefficients: Weights that map :meth:`features` to the log odds that hits are abusive.
    """

    terms: Mapping[str, Sequence[float]]
    ordinary: frozenset[str] = frozenset()
    contexts: Mapping[str, float] = field(default_factory=CONTEXT_PRIORS.copy)
    background: float = 0.01
    coefficients: Sequence[float] = (0.0, 1.0, 0.0, 0.0)

    @classmethod
    def from_terms(
        cls, terms: Iterable[str], ordinary: Iterable[str] = ()
    ) -> ToxicityModel:
        """Build a model with prior weights from a curated list of words and stems (``idiot-``)."""
        weights = {term: prior_weights(term) for term in map(fold, terms)}
        return cls(weights, frozenset(map(fold, ordinary)))

    def best_match(self, word: str, matches: Matches) -> tuple:
        """Return the best match as (weight, term, edit distance), or ``()`` for a benign word."""
        best = max(
            ((self.terms[term][edits], term, edits) for term, edits in matches),
            default=(),
        )
        return (
            best if best and best[0] >= MIN_WEIGHT and word not in self.ordinary else ()
        )

    def features(self, hits: Sequence[Mapping], n_words: int) -> list[float]:
        """Return the intercept, log odds that any hit is abusive, hit diversity and hit density."""
        weights = {
            hit["word"]: self.terms[hit["term"]][hit["distance"]] for hit in hits
        }
        p_benign = max(math.prod(1 - weight for weight in weights.values()), 1e-6)
        log_density = math.log(100 * len(hits) / n_words)
        return [1.0, math.log(1 / p_benign - 1), math.log(len(weights)), log_density]

    def score(self, hits: Sequence[Mapping], n_words: int) -> float:
        """Return the highest score across contexts. Context weight caps the hits' contribution."""
        max_score = 0.0
        for context_weight in {self.contexts[hit["context"]] for hit in hits}:
            eligible_hits = [
                hit for hit in hits if self.contexts[hit["context"]] >= context_weight
            ]
            log_odds = np.dot(self.coefficients, self.features(eligible_hits, n_words))
            max_score = max(
                max_score, context_weight * (1 + math.tanh(log_odds / 2)) / 2
            )
        return 1 - (1 - self.background) * (1 - max_score)


def prior_weights(term: str) -> tuple[float, ...]:
    """Return priors by edit distance, trusting edits that change under a quarter of the term."""
    distances = range(1, allowed_edits(term) + 1)
    return (0.9, *(0.6 if 4 * distance < len(term) else 0.1 for distance in distances))


def fold(word: str) -> str:
    """Normalize a word or stem to lexicon form: lowercase, with lookalikes mapped to letters."""
    letters = "".join(chr(code % _SYMBOL) for code in map(_letter_code, word) if code)
    return letters + STEM if word.endswith(STEM) else letters


class NormalizedWords:
    """The ``distinct`` normalized words in a batch of texts, and the positions where they occur."""

    def __init__(self, texts: pa.Array):
        self.texts = to_list(texts)
        codes, offsets = map_characters(
            [f"{text} " for text in self.texts], _letter_code
        )
        is_symbol = codes >= _SYMBOL
        in_word = (codes != 0) & ~is_symbol
        starts, ends = find_runs(is_symbol, offsets)
        is_infix = in_word[starts - 1] & in_word[ends] & (ends - starts <= 2)
        in_word[starts[is_infix]] = in_word[ends[is_infix] - 1] = True

        starts, ends = find_runs(in_word, offsets)
        letters = codes[in_word] & np.uint32(_SYMBOL - 1)
        words = buffers_to_strings(
            letters, 4 * sizes_to_offsets(ends - starts), pa.large_binary()
        )
        words = words.dictionary_encode()
        joined = " ".encode("utf-32-le").join(to_list(words.dictionary))
        self.distinct = joined.decode("utf-32-le").split(" ") if joined else []
        self.indices = words.indices.to_numpy()
        self.owners = offsets_to_parent_indices(np.searchsorted(starts, offsets))
        self.starts, self.ends = (
            starts - offsets[self.owners],
            ends - offsets[self.owners],
        )

    def places_of(self, word_indices: Iterable[int]) -> np.ndarray:
        """Return every position of the given words, identified by their index in ``distinct``."""
        is_selected = np.zeros(len(self.distinct), bool)
        is_selected[list(word_indices)] = True
        return np.flatnonzero(is_selected[self.indices])

    def context(self, position: int) -> str:
        """Classify the context of the word at this position as a key of ``CONTEXT_PRIORS``."""
        text = self.texts[self.owners[position]]
        start = self.starts[position]
        end = self.ends[position]
        before = text[max(0, start - WINDOW_CHARACTERS) : start].rpartition("\n")[2]
        after = text[end : end + WINDOW_CHARACTERS].partition("\n")[0]
        context_words = before.split()[-WINDOW_WORDS:] + after.split()[:WINDOW_WORDS]
        cues = set(_LETTERS.findall(" ".join(context_words).lower()))
        is_quoted = (
            (_CLOSING_QUOTE.match(after) and _OPEN_QUOTE.search(before))
            or (before.endswith(("'", "‘")) and after.startswith(("'", "’")))
            or before.startswith("> ")
        )
        if is_quoted:
            return "cited" if cues & REPORTED_SPEECH_WORDS else "quoted"
        if cues & SECOND_PERSON_WORDS:
            return "addressed"
        return "reported" if cues & REPORTED_SPEECH_WORDS else "plain"


class TermMatcher:
    """Fuzzy-matches words against lexicon terms, caching trie lookups per worker."""

    def __init__(self, terms: Iterable[str]):
        self._trie = TermTrie(terms)
        self._memo = WordCache(
            pa.list_(pa.struct({"term": pa.string(), "edits": pa.int8()}))
        )

    def matches(self, words: NormalizedWords) -> dict[int, Matches]:
        """Return the matching terms keyed by distinct word index, omitting unmatched words."""
        results = self._memo.look_up(
            pa.array(words.distinct, pa.string()), self._trie.near
        )
        matched_indices = np.flatnonzero(results.value_lengths().to_numpy())
        return {
            index: tuple((match["term"], match["edits"]) for match in matches)
            for index, matches in zip(
                matched_indices.tolist(), results.take(matched_indices).to_pylist()
            )
        }


class HitScanner:
    """Scans texts for a model's lexicon hits."""

    def __init__(self, model: ToxicityModel):
        self._model = model
        self._matcher = TermMatcher(model.terms)

    def scan(self, texts: pa.Array) -> tuple[list[list[dict]], np.ndarray]:
        """Return the hits and the word count of each text."""
        words = NormalizedWords(texts)
        matches = {
            index: best
            for index, candidates in self._matcher.matches(words).items()
            if (best := self._model.best_match(words.distinct[index], candidates))
        }
        hits: list[list[dict]] = [[] for _ in words.texts]
        for position in words.places_of(matches):
            index = words.indices[position]
            _, term, edits = matches[index]
            hit = {
                "start": words.starts[position],
                "end": words.ends[position],
                "word": words.distinct[index],
            }
            hit |= {"term": term, "distance": edits, "context": words.context(position)}
            hits[words.owners[position]].append(hit)
        return hits, np.bincount(words.owners, minlength=len(texts))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score each input row, returning ``doc_id``, ``doc_key``, ``score`` (0 to 1) and ``hits``.

    Each hit has its code point span, normalized word, matched term, edit distance and context.
    The score depends only on the text. Null and empty texts get the model's background score.
    """
    scanner = HitScanner(model)

    def score_batch(batch: pa.RecordBatch) -> dict:
        hits, word_counts = scanner.scan(batch["text"])
        return {"score": list(map(model.score, hits, word_counts)), "hits": hits}

    hit_schema = "struct<start long, end long, word string, term string, distance int, context string>"
    df = documents.select(doc_id(), doc_key(), text_or_empty())
    return map_slices(
        df,
        score_batch,
        f"score double, hits array<{hit_schema}>",
        ["doc_id", "doc_key"],
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the documents that score below the threshold, preserving duplicate rows."""
    scores = score_toxicity(documents, model)
    return drop_documents(documents, scores.filter(col("score") >= threshold))


def _letter_code(character: str) -> int:
    if character in LOOKALIKE_SYMBOLS:
        return _SYMBOL + ord(LOOKALIKE_SYMBOLS[character])
    if unicodedata.category(character)[0] not in "LMN":
        return 0
    return ord(LOOKALIKE_DIGITS.get(character) or character.lower()[0])
